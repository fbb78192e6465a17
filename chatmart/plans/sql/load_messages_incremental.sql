-- The message table after an incremental load.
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
loaded AS (
    SELECT * FROM copies WHERE time > (SELECT oldest FROM checkpoint) AND time <= 1483228800
),
newest AS (
    SELECT * FROM loaded
    QUALIFY row_number() OVER (PARTITION BY channel_id, member_id, epoch_ts ORDER BY fetch_seq DESC, item_index DESC) = 1
),
last_id AS (
    SELECT coalesce(max(message_id), 0) AS id
    FROM (SELECT message_id FROM stored_messages UNION ALL SELECT message_id FROM stored_reactions)
),
new_ids AS (
    SELECT channel_id, member_id, epoch_ts,
        (SELECT id FROM last_id) + row_number() OVER (ORDER BY min([fetch_seq, item_index])) AS message_id
    FROM loaded ANTI JOIN stored_messages USING (channel_id, member_id, epoch_ts)
    GROUP BY channel_id, member_id, epoch_ts
)
SELECT channel_id, member_id, epoch_ts, coalesce(n.text, s.text) AS text, message_id AS stored_id, message_id
FROM stored_messages s LEFT JOIN newest n USING (channel_id, member_id, epoch_ts)
UNION ALL
SELECT channel_id, member_id, epoch_ts, text, NULL, message_id FROM new_ids JOIN newest USING (channel_id, member_id, epoch_ts)
