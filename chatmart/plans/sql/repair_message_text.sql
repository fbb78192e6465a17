-- The landed messages with an unusable time or text.
WITH items AS (
    SELECT fetch_seq, export_id, channel_id,
        CAST(generate_subscripts(messages, 1) - 1 AS INTEGER) AS item_index, unnest(messages) AS entry
    FROM (SELECT DISTINCT * FROM history_pages WHERE ok)
),
checked AS (
    SELECT *, coalesce(regexp_full_match(entry.ts, '[0-9]{1,10}([.][0-9]{1,6})?'), false) AS good_time
    FROM items
    WHERE lower(entry.type) = 'message'
)
SELECT fetch_seq, item_index, channel_id, coalesce(entry.user, '') AS member_id, entry.ts AS epoch_ts,
    CASE WHEN good_time THEN 'bad_text' ELSE 'bad_timestamp' END AS problem,
    CASE WHEN good_time THEN 'Unknown' END AS stored_text
FROM checked
WHERE NOT good_time OR contains(entry.text, chr(0))
