-- Messages by kind of author in each hour of the week.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
kinds AS (
    SELECT dayname(day) AS day_of_week, strftime(moment, '%H') AS military_hour,
        CASE WHEN u.member_id IS NULL THEN 'unknown' WHEN is_bot THEN 'bot' ELSE 'human' END AS kind
    FROM timed t LEFT JOIN stored_members u ON u.member_id = t.member_id
),
grid AS (
    SELECT dayname(moment) AS day_of_week, strftime(moment, '%H') AS military_hour
    FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2016-01-08', INTERVAL 1 HOUR) hours(moment)
)
SELECT day_of_week, military_hour, count(kind) AS messages,
    count(*) FILTER (kind = 'human') AS human_messages, count(*) FILTER (kind = 'bot') AS bot_messages,
    count(*) FILTER (kind = 'unknown') AS unknown_messages
FROM grid LEFT JOIN kinds USING (day_of_week, military_hour)
GROUP BY ALL
