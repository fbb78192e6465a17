-- The messages on each holiday, a week before and a week after.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS d FROM timed
),
holidays AS (
    SELECT d, CASE
        WHEN strftime(d, '%m-%d') = '01-01' THEN 'New Year''s Day'
        WHEN strftime(d, '%b %a') = 'Jan Mon' AND nth = 3 AND year(d) >= 1983 THEN 'Martin Luther King Jr Day'
        WHEN strftime(d, '%m-%d') = '02-14' THEN 'Valentine''s Day'
        WHEN strftime(d, '%b %a') = 'Feb Mon' AND nth = 3 THEN 'President''s Day'
        WHEN strftime(d, '%m-%d') = '03-17' THEN 'Saint Patrick''s Day'
        WHEN strftime(d, '%b %a') = 'May Sun' AND nth = 2 THEN 'Mother''s Day'
        WHEN strftime(d, '%b %a') = 'May Mon' AND month(d + 7) = 6 THEN 'Memorial Day'
        WHEN strftime(d, '%b %a') = 'Jun Sun' AND nth = 3 THEN 'Father''s Day'
        WHEN strftime(d, '%m-%d') = '07-04' THEN 'Independence Day'
        WHEN strftime(d, '%b %a') = 'Sep Mon' AND nth = 1 THEN 'Labor Day'
        WHEN strftime(d, '%m-%d') = '10-31' THEN 'Halloween'
        WHEN strftime(d - 1, '%b %a') = 'Nov Mon' AND day(d - 1) <= 7 THEN 'Election Day'
        WHEN strftime(d, '%b %a') = 'Nov Thu' AND nth = 4 THEN 'Thanksgiving Day'
        WHEN strftime(d, '%m-%d') = '12-25' THEN 'Christmas Day'
    END AS holiday_text
    FROM (SELECT d, ceil(day(d) / 7) AS nth FROM days)
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, holiday_text,
    (SELECT count(*) FROM timed WHERE day = d) AS messages,
    (SELECT count(*) FROM timed WHERE day = d - 7) AS week_before,
    (SELECT count(*) FROM timed WHERE day = d + 7) AS week_after
FROM holidays
WHERE holiday_text IS NOT NULL
