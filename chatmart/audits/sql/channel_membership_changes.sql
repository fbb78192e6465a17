-- Who joins and leaves with the newest complete listing.
WITH snapshot AS (
    SELECT max(export_id) AS export_id
    FROM (SELECT export_id FROM channel_pages GROUP BY export_id HAVING bool_and(ok IS TRUE))
),
entries AS (
    SELECT fetch_seq, export_id,
        CAST(generate_subscripts(channels, 1) - 1 AS INTEGER) AS item_index, unnest(channels) AS entry
    FROM (SELECT DISTINCT * FROM channel_pages WHERE export_id = (SELECT export_id FROM snapshot))
),
listed AS (
    SELECT * FROM (SELECT entry.id AS channel_id, unnest(entry.members) AS member_id FROM entries)
    WHERE channel_id IS NOT NULL AND member_id IS NOT NULL
),
held AS (
    SELECT channel_id, member_id FROM stored_channel_members
    WHERE channel_id IS NOT NULL AND member_id IS NOT NULL AND (SELECT export_id FROM snapshot) IS NOT NULL
)
SELECT *, 'joined' AS change FROM (SELECT * FROM listed EXCEPT SELECT * FROM held)
UNION ALL
SELECT *, 'left' FROM (SELECT * FROM held EXCEPT SELECT * FROM listed)
