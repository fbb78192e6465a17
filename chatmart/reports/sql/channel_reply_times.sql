-- The delay until someone else writes, by channel.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?') AND member_id <> ''
    )
),
replies AS (
    SELECT channel_id, second - lag(second) OVER in_order AS delay
    FROM timed
    WINDOW in_order AS (PARTITION BY channel_id ORDER BY CAST(epoch_ts AS DECIMAL(20, 6)), message_id)
    QUALIFY member_id <> lag(member_id) OVER in_order
)
SELECT channel_id, count(*) AS replies,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_seconds,
    list_sort(list(delay))[(9 * count(*) + 9) // 10] AS p90_seconds,
    count(*) FILTER (delay <= 3600) AS within_hour
FROM replies
GROUP BY channel_id
