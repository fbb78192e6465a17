-- The distinct landed messages of each channel and day.
WITH items AS (
    SELECT fetch_seq, export_id, channel_id,
        CAST(generate_subscripts(messages, 1) - 1 AS INTEGER) AS item_index, unnest(messages) AS entry
    FROM (SELECT DISTINCT * FROM history_pages WHERE ok)
),
messages AS (
    SELECT DISTINCT channel_id, coalesce(entry.user, '') AS member_id, entry.ts AS epoch_ts
    FROM items
    WHERE lower(entry.type) = 'message'
),
timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
)
SELECT channel_id, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, count(*) AS messages,
    min(moment) AS first_at, max(moment) AS last_at
FROM timed
GROUP BY ALL
