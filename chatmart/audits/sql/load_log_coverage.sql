-- Each run's window and the stored messages in it.
WITH windows AS (
    SELECT run_id, coalesce(lag(high_water) OVER (ORDER BY run_id), 0) AS oldest, high_water AS latest
    FROM load_log
),
times AS (
    SELECT TRY_CAST(epoch_ts AS DECIMAL(20, 6)) AS time
    FROM stored_messages
    WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
)
SELECT run_id, oldest, latest, latest < oldest AS set_back, count(time) AS messages
FROM windows LEFT JOIN times ON time > oldest AND time <= latest
GROUP BY run_id, oldest, latest
