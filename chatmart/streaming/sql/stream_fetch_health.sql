-- The history requests of each ten minutes.
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS responses,
    count(*) FILTER (ok IS NOT TRUE) AS failures,
    count(*) FILTER (ok IS NOT TRUE AND error = 'ratelimited') AS rate_limited,
    CAST(coalesce(sum(len(messages)) FILTER (ok), 0) AS BIGINT) AS item_count
FROM (SELECT DISTINCT * FROM history_pages)
GROUP BY ALL
