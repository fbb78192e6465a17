-- Activity by fiscal month, quarter and year, and in total.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
periods AS (
    SELECT member_id, channel_id, day - INTERVAL 9 MONTH AS shifted,
        printf('FY %02d/%02d', (year(shifted)) % 100, (year(shifted) + 1) % 100) AS label,
        CAST(quarter(shifted) AS INTEGER) AS quarter, CAST(month(shifted) AS INTEGER) AS month
    FROM timed
)
SELECT coalesce(label, 'All') AS fiscal_year, coalesce(quarter, 0) AS fiscal_quarter,
    coalesce(month, 0) AS fiscal_month, count(*) AS messages,
    count(DISTINCT nullif(member_id, '')) AS authors, count(DISTINCT channel_id) AS channels
FROM periods
GROUP BY ROLLUP (label, quarter, month)
HAVING count(*) > 0
