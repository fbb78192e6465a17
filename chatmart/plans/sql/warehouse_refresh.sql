-- All messages after the landed export is merged into the stored tables.
WITH lines AS (
    SELECT *, coalesce(CAST(json_extract(object, '$.ok') AS VARCHAR) = 'true', false) AS good
    FROM (
        SELECT DISTINCT *,
            CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
        FROM landed_lines
    )
),
checkpoint AS (
    SELECT coalesce(arg_max(high_water, run_id), 0) AS oldest FROM load_log
),
member_entries AS (
    SELECT fetch_seq, request_id,
        CAST(generate_subscripts(list, 1) - 1 AS INTEGER) AS item_index, unnest(list) AS entry
    FROM (
        SELECT *, json_extract(object, '$.members[*]') AS list
        FROM lines
        WHERE good AND folder = 'members'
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
members AS (
    SELECT member_id FROM stored_members UNION SELECT entry ->> 'id' FROM member_entries
),
channels AS (
    SELECT channel_id FROM stored_channels UNION SELECT entry ->> 'id' FROM channel_entries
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
        AND TRY_CAST(epoch_ts AS DECIMAL(20, 6)) > (SELECT oldest FROM checkpoint)
        AND TRY_CAST(epoch_ts AS DECIMAL(20, 6)) <= 1469664000
        AND request_id IN (SELECT channel_id FROM channels WHERE channel_id <> 'Unknown')
),
landed_reactions AS (
    SELECT DISTINCT channel_id, member_id, epoch_ts,
        coalesce(reaction.name, '') AS reaction_name, coalesce(reactor, '') AS reactor_id
    FROM (SELECT *, unnest(reaction.users) AS reactor FROM (SELECT *, unnest(reactions) AS reaction FROM loaded))
),
newest AS (
    SELECT * FROM loaded
    QUALIFY row_number() OVER (PARTITION BY channel_id, member_id, epoch_ts ORDER BY fetch_seq DESC, item_index DESC) = 1
),
held_reactions AS (
    SELECT m.channel_id, m.member_id, m.epoch_ts, r.reaction_name, r.member_id AS reactor_id
    FROM stored_reactions r JOIN stored_messages m USING (message_id)
),
messages AS (
    SELECT channel_id, member_id, epoch_ts, CASE WHEN contains(text, chr(0)) THEN 'Unknown' ELSE text END AS text
    FROM newest
    UNION ALL
    SELECT channel_id, member_id, epoch_ts, text FROM stored_messages ANTI JOIN newest USING (channel_id, member_id, epoch_ts)
),
counts AS (
    SELECT channel_id, member_id, epoch_ts, count(*) AS reactions
    FROM (SELECT * FROM held_reactions UNION SELECT * FROM landed_reactions)
    GROUP BY ALL
)
SELECT channel_id, m.member_id AS author_id, epoch_ts,
    CASE WHEN m.member_id IN (SELECT member_id FROM members) THEN m.member_id ELSE 'Unknown' END AS member_id,
    text, coalesce(reactions, 0) AS reactions
FROM messages m LEFT JOIN counts USING (channel_id, member_id, epoch_ts)
