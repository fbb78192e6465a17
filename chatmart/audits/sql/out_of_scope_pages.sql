-- The good pages about channels and members that are not stored.
WITH skipped AS (
    SELECT DISTINCT 'history' AS endpoint, fetch_seq, channel_id AS request_id, len(messages) AS size
    FROM history_pages
    WHERE ok AND channel_id NOT IN (SELECT channel_id FROM stored_channels WHERE channel_id <> 'Unknown')
    UNION ALL
    SELECT DISTINCT 'stars', fetch_seq, member_id, len(items)
    FROM star_pages
    WHERE ok AND member_id NOT IN (SELECT member_id FROM stored_members WHERE member_id <> 'Unknown')
)
SELECT endpoint, request_id, count(*) AS pages, CAST(coalesce(sum(size), 0) AS BIGINT) AS item_count
FROM skipped
GROUP BY ALL
