-- Each channel's totals after every good history line is merged, whatever its times.
WITH good AS (
    SELECT * FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS object FROM landed_lines)
    WHERE CAST(json_extract(object, '$.ok') AS VARCHAR) = 'true'
),
known AS (
    SELECT channel_id FROM stored_channels
    UNION
    SELECT unnest(from_json(object -> 'channels', '[{"id": "VARCHAR"}]')).id FROM good WHERE folder = 'channels'
),
items AS (
    SELECT request_id AS channel_id,
        unnest(from_json(object -> 'messages', '[{"type": "VARCHAR", "ts": "VARCHAR", "user": "VARCHAR",
            "reactions": [{"name": "VARCHAR", "users": ["VARCHAR"]}]}]')) AS entry
    FROM good
    WHERE folder = 'history' AND request_id IN (SELECT channel_id FROM known WHERE channel_id <> 'Unknown')
),
copies AS (
    SELECT channel_id, coalesce(entry.user, '') AS member_id, entry.ts AS epoch_ts, entry.reactions
    FROM items
    WHERE lower(entry.type) = 'message' AND regexp_full_match(entry.ts, '[0-9]{1,10}([.][0-9]{1,6})?')
),
messages AS (
    SELECT channel_id, member_id, epoch_ts FROM stored_messages
    UNION
    SELECT channel_id, member_id, epoch_ts FROM copies
),
reactions AS (
    SELECT m.channel_id, m.member_id, m.epoch_ts, r.reaction_name, r.member_id AS reactor_id
    FROM stored_reactions r JOIN stored_messages m USING (message_id)
    UNION
    SELECT channel_id, member_id, epoch_ts, coalesce(reaction.name, ''), coalesce(reactor, '')
    FROM (SELECT *, unnest(reaction.users) AS reactor FROM (SELECT *, unnest(reactions) AS reaction FROM copies))
)
SELECT channel_id, count(*) AS messages,
    (SELECT count(*) FROM reactions r WHERE r.channel_id = m.channel_id) AS reactions
FROM messages m
GROUP BY channel_id
