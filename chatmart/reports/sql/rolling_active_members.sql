-- The distinct authors in the 1, 7 and 30 days that end with each day.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?') AND member_id <> ''
    )
),
days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS d FROM timed
),
reach AS (
    SELECT member_id, CAST(unnest(range(30)) AS INTEGER) AS age, day
    FROM (SELECT DISTINCT member_id, day FROM timed)
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
    count(DISTINCT member_id) FILTER (age < 1) AS active_1d,
    count(DISTINCT member_id) FILTER (age < 7) AS active_7d,
    count(DISTINCT member_id) AS active_30d
FROM days LEFT JOIN reach ON day + age = d
GROUP BY d
