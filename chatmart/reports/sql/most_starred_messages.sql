-- How many members star each message.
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
),
starred AS (
    SELECT entry.channel AS channel_id, coalesce(entry.message.user, '') AS author_id,
        entry.message.ts AS epoch_ts, count(DISTINCT member_id) AS stars
    FROM entries
    WHERE lower(entry.type) = 'message' AND lower(entry.message.type) = 'message'
        AND entry.channel IS NOT NULL AND entry.message.ts IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, CAST(rank() OVER (PARTITION BY s.channel_id ORDER BY stars DESC) AS INTEGER) AS star_rank, message_id
FROM starred s
LEFT JOIN stored_messages m ON m.channel_id = s.channel_id AND m.member_id = author_id AND m.epoch_ts = s.epoch_ts
