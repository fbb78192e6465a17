-- How the reactions on each stored message's newest copy differ from the stored ones.
WITH items AS (
    SELECT fetch_seq, export_id, channel_id,
        CAST(generate_subscripts(messages, 1) - 1 AS INTEGER) AS item_index, unnest(messages) AS entry
    FROM (SELECT DISTINCT * FROM history_pages WHERE ok)
),
copies AS (
    SELECT fetch_seq, item_index, channel_id, coalesce(entry.user, '') AS member_id, entry.ts AS epoch_ts,
        entry.reactions
    FROM items
    WHERE lower(entry.type) = 'message'
),
newest AS (
    SELECT * FROM copies
    QUALIFY row_number() OVER (PARTITION BY channel_id, member_id, epoch_ts ORDER BY fetch_seq DESC, item_index DESC) = 1
),
landed_reactions AS (
    SELECT DISTINCT channel_id, member_id, epoch_ts,
        coalesce(reaction.name, '') AS reaction_name, coalesce(reactor, '') AS reactor_id
    FROM (SELECT *, unnest(reaction.users) AS reactor FROM (SELECT *, unnest(reactions) AS reaction FROM newest))
),
shown AS (
    SELECT message_id, reaction_name, reactor_id AS member_id
    FROM landed_reactions JOIN stored_messages USING (channel_id, member_id, epoch_ts)
),
held AS (
    SELECT * FROM stored_reactions
    WHERE message_id IN (SELECT message_id FROM stored_messages JOIN newest USING (channel_id, member_id, epoch_ts))
)
SELECT *, 'missed' AS status FROM (SELECT * FROM shown EXCEPT SELECT * FROM held)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM held EXCEPT SELECT * FROM shown)
