-- The stored or next free id of each landed message.
WITH items AS (
    SELECT fetch_seq, export_id, channel_id,
        CAST(generate_subscripts(messages, 1) - 1 AS INTEGER) AS item_index, unnest(messages) AS entry
    FROM (SELECT DISTINCT * FROM history_pages WHERE ok)
),
copies AS (
    SELECT fetch_seq, export_id, item_index, channel_id, coalesce(entry.user, '') AS member_id,
        entry.ts AS epoch_ts, TRY_CAST(entry.ts AS DECIMAL(20, 6)) AS time, entry.reactions,
        coalesce(entry.text, '') AS text
    FROM items
    WHERE lower(entry.type) = 'message' AND regexp_full_match(entry.ts, '[0-9]{1,10}([.][0-9]{1,6})?')
),
last_id AS (
    SELECT coalesce(max(message_id), 0) AS id
    FROM (SELECT message_id FROM stored_messages UNION ALL SELECT message_id FROM stored_reactions)
),
new_ids AS (
    SELECT channel_id, member_id, epoch_ts,
        (SELECT id FROM last_id) + row_number() OVER (ORDER BY min([fetch_seq, item_index])) AS message_id
    FROM copies ANTI JOIN stored_messages USING (channel_id, member_id, epoch_ts)
    GROUP BY channel_id, member_id, epoch_ts
)
SELECT *, true AS is_new FROM new_ids
UNION ALL
SELECT channel_id, member_id, epoch_ts, message_id, false
FROM stored_messages SEMI JOIN copies USING (channel_id, member_id, epoch_ts)
