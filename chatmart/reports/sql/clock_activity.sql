-- Each second of the day with its clock attributes and its messages.
WITH counts AS (
    SELECT TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) % 86400 AS number, count(*) AS messages
    FROM stored_messages
    WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    GROUP BY number
),
clock AS (
    SELECT number, make_timestamp(number * 1000000) AS t FROM range(86400) seconds(number)
)
SELECT CAST(number AS INTEGER) AS time_key, strftime(t, '%H:%M:%S') AS time,
    CASE WHEN number < 3600 THEN '00' ELSE strftime(t, '%I') END AS hour,
    strftime(t, '%H') AS military_hour, strftime(t, '%M') AS minute, strftime(t, '%S') AS second,
    strftime(t, '%p') AS am_pm, strftime(t, '%I:%M:%S %p') AS standard_time,
    coalesce(messages, 0) AS messages
FROM clock LEFT JOIN counts USING (number)
