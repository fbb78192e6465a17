-- The message table after all history pages are merged, whatever their times.
WITH items AS (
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
newest AS (
    SELECT * FROM copies
    QUALIFY row_number() OVER (PARTITION BY channel_id, member_id, epoch_ts ORDER BY fetch_seq DESC, item_index DESC) = 1
)
SELECT channel_id, member_id, epoch_ts, text, fetch_seq FROM newest
UNION ALL
SELECT channel_id, member_id, epoch_ts, text, NULL FROM stored_messages ANTI JOIN newest USING (channel_id, member_id, epoch_ts)
