-- Each export's window and the number of messages after it.
WITH checkpoint AS (
    SELECT coalesce(arg_max(high_water, run_id), 0) AS oldest FROM load_log
),
items AS (
    SELECT fetch_seq, export_id, channel_id,
        CAST(generate_subscripts(messages, 1) - 1 AS INTEGER) AS item_index, unnest(messages) AS entry
    FROM (SELECT DISTINCT * FROM history_pages WHERE ok)
),
copies AS (
    SELECT fetch_seq, export_id, item_index, channel_id, coalesce(entry.user, '') AS member_id,
        entry.ts AS epoch_ts, TRY_CAST(entry.ts AS DECIMAL(20, 6)) AS time, entry.reactions,
        CASE WHEN contains(entry.text, chr(0)) THEN 'Unknown' ELSE coalesce(entry.text, '') END AS text
    FROM items
    WHERE lower(entry.type) = 'message' AND regexp_full_match(entry.ts, '[0-9]{1,10}([.][0-9]{1,6})?')
        AND channel_id IN (SELECT channel_id FROM stored_channels WHERE channel_id <> 'Unknown')
),
exports AS (
    SELECT export_id, CAST(epoch_us(min(fetched_at)) * 0.000001 AS DECIMAL(20, 6)) AS latest,
        count(DISTINCT fetch_seq) FILTER (ok IS NOT TRUE) AS failed_pages
    FROM history_pages
    GROUP BY export_id
),
windows AS (
    SELECT *, coalesce(
        (SELECT arg_max(b.latest, b.export_id) FROM exports b WHERE b.export_id < e.export_id AND b.failed_pages = 0),
        (SELECT oldest FROM checkpoint)) AS oldest
    FROM exports e
),
added AS (
    SELECT min(export_id) AS export_id
    FROM copies JOIN windows USING (export_id) ANTI JOIN stored_messages USING (channel_id, member_id, epoch_ts)
    WHERE time > oldest AND time <= latest
    GROUP BY channel_id, member_id, epoch_ts
)
SELECT export_id, CAST(oldest AS DECIMAL(20, 6)) AS oldest, latest, failed_pages,
    failed_pages = 0 AS checkpoint_written,
    (SELECT count(*) FROM stored_messages)
        + (SELECT count(*) FROM added a WHERE a.export_id <= w.export_id) AS messages_after
FROM windows w
