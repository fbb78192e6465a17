-- The known channels and members without a good page in the newest export.
WITH requests AS (
    SELECT 'history' AS endpoint, channel_id AS request_id FROM stored_channels
    UNION ALL
    SELECT 'stars', member_id FROM stored_members
),
attempts AS (
    SELECT 'history' AS endpoint, channel_id AS request_id, fetch_seq, ok, error
    FROM history_pages WHERE export_id = (SELECT max(export_id) FROM history_pages)
    UNION ALL
    SELECT 'stars', member_id, fetch_seq, ok, error
    FROM star_pages WHERE export_id = (SELECT max(export_id) FROM star_pages)
)
SELECT endpoint, request_id, CASE WHEN fetch_seq IS NULL THEN 'never_landed' ELSE 'failed' END AS status,
    error AS last_error
FROM requests
ANTI JOIN (SELECT * FROM attempts WHERE ok) USING (endpoint, request_id)
LEFT JOIN attempts USING (endpoint, request_id)
WHERE request_id <> 'Unknown'
QUALIFY row_number() OVER (PARTITION BY endpoint, request_id ORDER BY fetch_seq DESC) = 1
