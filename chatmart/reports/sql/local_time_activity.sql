-- Messages by time zone and local hour.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
zones AS (
    SELECT member_id, time_zone FROM stored_members
    WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%')
),
clocks AS (
    SELECT member_id, time_zone, timezone(coalesce(time_zone, 'UTC'), to_timestamp(second)) AS clock
    FROM timed LEFT JOIN zones USING (member_id)
)
SELECT coalesce(time_zone, 'Unknown') AS time_zone, CAST(hour(clock) AS INTEGER) AS local_hour,
    count(*) AS messages, count(*) FILTER (isodow(clock) >= 6) AS weekend_messages,
    count(DISTINCT nullif(member_id, '')) AS authors
FROM clocks
GROUP BY 1, 2
