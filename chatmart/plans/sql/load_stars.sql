-- Each known member's stars from their newest complete listing.
WITH snapshots AS (
    SELECT member_id, max(export_id) AS export_id
    FROM (SELECT member_id, export_id FROM star_pages GROUP BY ALL HAVING bool_and(ok IS TRUE))
    GROUP BY member_id
),
listings AS (
    SELECT * FROM star_pages SEMI JOIN snapshots USING (member_id, export_id)
),
entries AS (
    SELECT fetch_seq, export_id, member_id,
        CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_index, unnest(items) AS entry
    FROM (SELECT DISTINCT * FROM listings WHERE paging.count IS DISTINCT FROM 0)
)
SELECT member_id, entry.type AS star_type, entry.channel AS channel_id,
    CASE WHEN lower(entry.type) = 'message' THEN entry.message.ts END AS epoch_ts,
    CASE WHEN lower(entry.type) = 'message' THEN entry.message.user END AS message_member_id
FROM entries SEMI JOIN stored_members USING (member_id)
WHERE member_id <> 'Unknown'
    AND (lower(entry.type) = 'channel' OR (lower(entry.type) = 'message' AND lower(entry.message.type) = 'message'))
