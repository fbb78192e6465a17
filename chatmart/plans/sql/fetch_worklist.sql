-- The requests of the next run.
WITH checkpoint AS (
    SELECT coalesce(arg_max(high_water, run_id), 0) AS oldest FROM load_log
)
SELECT 'history' AS request_kind, channel_id AS request_id,
    (SELECT CAST(oldest AS DECIMAL(20, 6)) FROM checkpoint) AS oldest
FROM stored_channels WHERE channel_id <> 'Unknown'
UNION ALL
SELECT 'stars', member_id, NULL FROM stored_members WHERE member_id <> 'Unknown'
