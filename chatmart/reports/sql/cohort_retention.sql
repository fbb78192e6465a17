-- The share of each first-month cohort that posts in each later month.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?') AND member_id <> ''
    )
),
cohorts AS (
    SELECT member_id, date_trunc('month', min(day)) AS cohort,
        count(*) OVER (PARTITION BY date_trunc('month', min(day))) AS cohort_size
    FROM timed
    GROUP BY member_id
)
SELECT CAST(strftime(cohort, '%Y%m') AS INTEGER) AS cohort_month,
    CAST(date_diff('month', cohort, day) AS INTEGER) AS months_since,
    count(DISTINCT member_id) AS active_members, cohort_size,
    count(DISTINCT member_id) / cohort_size AS retention
FROM timed JOIN cohorts USING (member_id)
GROUP BY cohort_month, months_since, cohort_size
