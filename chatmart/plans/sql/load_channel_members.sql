-- The memberships of the newest complete listing, else the stored ones.
WITH snapshot AS (
    SELECT max(export_id) AS export_id
    FROM (SELECT export_id FROM channel_pages GROUP BY export_id HAVING bool_and(ok IS TRUE))
),
entries AS (
    SELECT fetch_seq, export_id,
        CAST(generate_subscripts(channels, 1) - 1 AS INTEGER) AS item_index, unnest(channels) AS entry
    FROM (SELECT DISTINCT * FROM channel_pages WHERE export_id = (SELECT export_id FROM snapshot))
)
SELECT unnest(entry.members) AS member_id, entry.id AS channel_id FROM entries WHERE entry.id IS NOT NULL
UNION ALL
SELECT member_id, channel_id FROM stored_channel_members WHERE (SELECT export_id FROM snapshot) IS NULL
