-- The outcome of each export's requests by endpoint.
WITH responses AS (
    SELECT 'members' AS endpoint, export_id, fetch_seq, fetched_at, ok, error FROM member_pages
    UNION ALL SELECT 'channels', export_id, fetch_seq, fetched_at, ok, error FROM channel_pages
    UNION ALL SELECT 'user_groups', export_id, fetch_seq, fetched_at, ok, error FROM group_pages
    UNION ALL SELECT 'stars', export_id, fetch_seq, fetched_at, ok, error FROM star_pages
    UNION ALL SELECT 'history', export_id, fetch_seq, fetched_at, ok, error FROM history_pages
)
SELECT endpoint, export_id, CASE WHEN ok THEN 'ok' ELSE coalesce(error, 'unknown_error') END AS outcome,
    count(DISTINCT fetch_seq) AS responses, count(*) AS landed_rows,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM responses
GROUP BY ALL
