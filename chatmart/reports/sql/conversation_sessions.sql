-- Each channel's conversations.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
marked AS (
    SELECT *, coalesce(second - lag(second) OVER (PARTITION BY channel_id ORDER BY second) > 1800, true) AS opens
    FROM timed
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY channel_id ORDER BY second) AS session_no FROM marked
)
SELECT channel_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS messages,
    count(DISTINCT nullif(member_id, '')) AS participants
FROM numbered
GROUP BY channel_id, session_no
