-- The calendar of whole years that covers every message.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
days AS (
    SELECT CAST(unnest(generate_series(
        make_date(least(min(year(day)), 2014), 1, 1),
        make_date(greatest(max(year(day)), 2016), 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
    FROM timed
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(day(d) AS INTEGER) AS day,
    day(d) || CASE WHEN day(d) // 10 = 1 THEN 'th' ELSE coalesce(['st', 'nd', 'rd'][day(d) % 10], 'th') END AS day_suffix,
    dayname(d) AS day_of_week,
    CAST(row_number() OVER (PARTITION BY year(d), month(d), dayname(d) ORDER BY d) AS INTEGER) AS dow_in_month,
    CAST(dayofyear(d) AS INTEGER) AS day_of_year,
    CAST(count(*) FILTER (dayofyear(d) = 1 OR dayname(d) = 'Sunday')
        OVER (PARTITION BY year(d) ORDER BY d) AS INTEGER) AS week_of_year,
    CAST(count(*) FILTER (day(d) = 1 OR dayname(d) = 'Sunday')
        OVER (PARTITION BY year(d), month(d) ORDER BY d) AS INTEGER) AS week_of_month,
    CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
    CAST(quarter(d) AS INTEGER) AS quarter, ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name,
    CAST(year(d) AS INTEGER) AS year, strftime(d, '%m/%d/%Y') AS standard_date
FROM days
