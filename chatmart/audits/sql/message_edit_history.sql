-- Each copy whose text differs from the version before it.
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
versions AS (
    SELECT channel_id, member_id, epoch_ts, fetch_seq, item_index, text FROM copies
    UNION ALL
    SELECT channel_id, member_id, epoch_ts, NULL, NULL, coalesce(text, '') FROM stored_messages
),
compared AS (
    SELECT *, lag(text) OVER (PARTITION BY channel_id, member_id, epoch_ts ORDER BY fetch_seq NULLS FIRST, item_index) AS old_text
    FROM versions
)
SELECT channel_id, member_id, epoch_ts,
    CAST(row_number() OVER (PARTITION BY channel_id, member_id, epoch_ts ORDER BY fetch_seq, item_index) AS INTEGER) AS edit_no,
    fetch_seq, item_index, old_text, text AS new_text
FROM compared
WHERE text <> old_text
