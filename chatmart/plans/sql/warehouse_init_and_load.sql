-- The row counts of a new warehouse after its first load.
WITH lines AS (
    SELECT *, coalesce(CAST(json_extract(object, '$.ok') AS VARCHAR) = 'true', false) AS good
    FROM (
        SELECT DISTINCT *,
            CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
        FROM landed_lines
    )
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
group_entries AS (
    SELECT fetch_seq, request_id,
        CAST(generate_subscripts(list, 1) - 1 AS INTEGER) AS item_index, unnest(list) AS entry
    FROM (
        SELECT *, json_extract(object, '$.usergroups[*]') AS list
        FROM lines
        WHERE good AND folder = 'user_groups'
            AND 'user_groups' NOT IN (SELECT folder FROM lines WHERE NOT good)
    )
),
star_entries AS (
    SELECT fetch_seq, request_id,
        CAST(generate_subscripts(list, 1) - 1 AS INTEGER) AS item_index, unnest(list) AS entry
    FROM (
        SELECT *, json_extract(object, '$.items[*]') AS list
        FROM lines
        WHERE good AND folder = 'stars'
            AND (object ->> '$.paging.count') IS DISTINCT FROM '0'
    )
),
members AS (
    SELECT DISTINCT entry ->> 'id' AS member_id FROM member_entries WHERE member_id <> 'Unknown'
),
channels AS (
    SELECT DISTINCT entry ->> 'id' AS channel_id FROM channel_entries WHERE channel_id <> 'Unknown'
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
SELECT 'members' AS table_name, count(*) + 1 AS row_count FROM members
UNION ALL SELECT 'channels', count(*) + 1 FROM channels
UNION ALL SELECT 'user_groups', count(DISTINCT entry ->> 'id') FROM group_entries
UNION ALL SELECT 'channel_members', CAST(coalesce(sum(json_array_length(entry, '$.members')), 0) AS BIGINT)
FROM channel_entries
WHERE (entry ->> 'id') IS NOT NULL AND 'channels' NOT IN (SELECT folder FROM lines WHERE NOT good)
UNION ALL SELECT 'group_members', CAST(coalesce(sum(json_array_length(entry, '$.users')), 0) AS BIGINT)
FROM group_entries
WHERE (entry ->> 'id') IS NOT NULL
UNION ALL SELECT 'group_channels', CAST(coalesce(sum(json_array_length(entry, '$.prefs.channels')), 0) AS BIGINT)
FROM group_entries
WHERE (entry ->> 'id') IS NOT NULL
UNION ALL SELECT 'stars', count(*)
FROM star_entries
SEMI JOIN members ON member_id = request_id
ANTI JOIN (SELECT request_id FROM lines WHERE folder = 'stars' AND NOT good) USING (request_id)
WHERE lower(entry ->> 'type') = 'channel'
    OR (lower(entry ->> 'type') = 'message' AND lower(entry ->> '$.message.type') = 'message')
UNION ALL SELECT 'messages', count(DISTINCT (channel_id, member_id, epoch_ts)) FROM loaded
UNION ALL SELECT 'reactions', count(*) FROM landed_reactions
UNION ALL SELECT 'load_log', CAST('history' NOT IN (SELECT folder FROM lines WHERE NOT good) AS BIGINT)
UNION ALL SELECT 'dates', 1096
UNION ALL SELECT 'times', 86400
