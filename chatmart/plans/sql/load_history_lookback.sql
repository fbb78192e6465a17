-- What a load from thirty days before the checkpoint does to each message.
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
    SELECT * FROM copies WHERE time > (SELECT oldest FROM checkpoint) - 2592000 AND time <= 1483228800
),
newest AS (
    SELECT * FROM loaded
    QUALIFY row_number() OVER (PARTITION BY channel_id, member_id, epoch_ts ORDER BY fetch_seq DESC, item_index DESC) = 1
),
landed_reactions AS (
    SELECT DISTINCT channel_id, member_id, epoch_ts,
        coalesce(reaction.name, '') AS reaction_name, coalesce(reactor, '') AS reactor_id
    FROM (SELECT *, unnest(reaction.users) AS reactor FROM (SELECT *, unnest(reactions) AS reaction FROM loaded))
),
held_reactions AS (
    SELECT m.channel_id, m.member_id, m.epoch_ts, r.reaction_name, r.member_id AS reactor_id
    FROM stored_reactions r JOIN stored_messages m USING (message_id)
),
added AS (
    SELECT channel_id, member_id, epoch_ts, count(*) AS new_reactions
    FROM (SELECT * FROM landed_reactions EXCEPT SELECT * FROM held_reactions)
    GROUP BY ALL
)
SELECT channel_id, member_id, epoch_ts, n.text,
    CASE WHEN message_id IS NULL THEN 'inserted' WHEN n.text = s.text THEN 'unchanged' ELSE 'updated' END AS action,
    coalesce(new_reactions, 0) AS new_reactions
FROM newest n
LEFT JOIN stored_messages s USING (channel_id, member_id, epoch_ts)
LEFT JOIN added USING (channel_id, member_id, epoch_ts)
