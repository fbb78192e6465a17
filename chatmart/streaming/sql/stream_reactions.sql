-- The landed reactions that are not stored.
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
        AND channel_id IN (SELECT channel_id FROM stored_channels WHERE channel_id <> 'Unknown')
),
landed_reactions AS (
    SELECT DISTINCT channel_id, member_id, epoch_ts,
        coalesce(reaction.name, '') AS reaction_name, coalesce(reactor, '') AS reactor_id
    FROM (SELECT *, unnest(reaction.users) AS reactor FROM (SELECT *, unnest(reactions) AS reaction FROM copies))
),
held_reactions AS (
    SELECT m.channel_id, m.member_id, m.epoch_ts, r.reaction_name, r.member_id AS reactor_id
    FROM stored_reactions r JOIN stored_messages m USING (message_id)
)
SELECT channel_id, member_id AS author_id, epoch_ts, reaction_name, reactor_id AS member_id,
    message_id AS stored_id
FROM (SELECT * FROM landed_reactions EXCEPT SELECT * FROM held_reactions)
LEFT JOIN stored_messages USING (channel_id, member_id, epoch_ts)
