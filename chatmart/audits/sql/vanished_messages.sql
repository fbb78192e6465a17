-- The stored messages inside a page's span that its export does not show.
WITH items AS (
    SELECT fetch_seq, export_id, channel_id,
        CAST(generate_subscripts(messages, 1) - 1 AS INTEGER) AS item_index, unnest(messages) AS entry
    FROM (SELECT DISTINCT * FROM history_pages WHERE ok)
),
spans AS (
    SELECT export_id, channel_id,
        min(TRY_CAST(entry.ts AS DECIMAL(20, 6))) AS opens, max(TRY_CAST(entry.ts AS DECIMAL(20, 6))) AS closes
    FROM items
    WHERE regexp_full_match(entry.ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    GROUP BY export_id, channel_id, fetch_seq
),
shown AS (
    SELECT export_id, channel_id, coalesce(entry.user, '') AS member_id, entry.ts AS epoch_ts FROM items
)
SELECT message_id, channel_id, epoch_ts, min(export_id) AS first_missing_export
FROM stored_messages JOIN spans USING (channel_id) ANTI JOIN shown USING (export_id, channel_id, member_id, epoch_ts)
WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    AND TRY_CAST(epoch_ts AS DECIMAL(20, 6)) > opens AND TRY_CAST(epoch_ts AS DECIMAL(20, 6)) < closes
GROUP BY ALL
