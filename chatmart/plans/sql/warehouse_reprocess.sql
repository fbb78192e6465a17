-- Each channel's totals after history is reloaded from the landed export.
WITH lines AS (
    SELECT *, coalesce(CAST(json_extract(object, '$.ok') AS VARCHAR) = 'true', false) AS good
    FROM (
        SELECT DISTINCT *,
            CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
        FROM landed_lines
    )
),
channel_entries AS (
    SELECT fetch_seq, request_id,
        CAST(generate_subscripts(list, 1) - 1 AS INTEGER) AS item_index, unnest(list) AS entry
    FROM (
        SELECT *, json_extract(object, '$.channels[*]') AS list
        FROM lines
        WHERE good AND folder = 'channels'
    )
),
listed AS (
    SELECT entry ->> 'id' AS channel_id, entry ->> 'name' AS name FROM channel_entries
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetch_seq DESC, item_index DESC) = 1
),
channels AS (
    SELECT * FROM listed
    UNION ALL
    SELECT channel_id, name FROM stored_channels ANTI JOIN listed USING (channel_id)
),
history_entries AS (
    SELECT fetch_seq, request_id,
        CAST(generate_subscripts(list, 1) - 1 AS INTEGER) AS item_index, unnest(list) AS entry
    FROM (
        SELECT *, json_extract(object, '$.messages[*]') AS list
        FROM lines
        WHERE good AND folder = 'history'
    )
),
loaded AS (
    SELECT fetch_seq, item_index, request_id AS channel_id, coalesce(entry ->> 'user', '') AS member_id,
        entry ->> 'ts' AS epoch_ts, coalesce(entry ->> 'text', '') AS text,
        from_json(entry -> 'reactions', '[{"name": "VARCHAR", "users": ["VARCHAR"]}]') AS reactions
    FROM history_entries
    WHERE lower(entry ->> 'type') = 'message' AND regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
        AND TRY_CAST(epoch_ts AS DECIMAL(20, 6)) > 0
        AND TRY_CAST(epoch_ts AS DECIMAL(20, 6)) <= 1469664000
        AND request_id IN (SELECT channel_id FROM channels WHERE channel_id <> 'Unknown')
),
landed_reactions AS (
    SELECT DISTINCT channel_id, member_id, epoch_ts,
        coalesce(reaction.name, '') AS reaction_name, coalesce(reactor, '') AS reactor_id
    FROM (SELECT *, unnest(reaction.users) AS reactor FROM (SELECT *, unnest(reactions) AS reaction FROM loaded))
)
SELECT channel_id, name AS channel_name,
    (SELECT count(DISTINCT (member_id, epoch_ts)) FROM loaded l WHERE l.channel_id = c.channel_id) AS messages,
    (SELECT count(DISTINCT nullif(member_id, '')) FROM loaded l WHERE l.channel_id = c.channel_id) AS authors,
    (SELECT count(*) FROM landed_reactions r WHERE r.channel_id = c.channel_id) AS reactions
FROM channels c
WHERE channel_id <> 'Unknown'
