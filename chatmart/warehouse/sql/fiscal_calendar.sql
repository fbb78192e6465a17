-- The fiscal periods of every calendar day at three month offsets.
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
),
months AS (
    SELECT d, month_offset, CAST((month(d) + month_offset + 11) % 12 + 1 AS INTEGER) AS fiscal_month,
        year(d - to_months(fiscal_month - 1)) AS began
    FROM (SELECT d, unnest([3, 0, -3]) AS month_offset FROM days)
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, month_offset, fiscal_month,
    (fiscal_month + 2) // 3 AS fiscal_quarter,
    ['First', 'Second', 'Third', 'Fourth'][fiscal_quarter] AS fiscal_quarter_name,
    printf('FY %02d/%02d', (began) % 100, (began + 1) % 100) AS fiscal_year
FROM months
