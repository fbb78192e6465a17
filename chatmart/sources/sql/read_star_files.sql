-- The channel stars and message stars in the good star lines.
WITH lines AS (
    SELECT *, coalesce(CAST(json_extract(object, '$.ok') AS VARCHAR) = 'true', false) AS good
    FROM (
        SELECT DISTINCT *,
            CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
        FROM landed_lines
    )
),
entries AS (
    SELECT fetch_seq, request_id,
        CAST(generate_subscripts(list, 1) - 1 AS INTEGER) AS item_index, unnest(list) AS entry
    FROM (
        SELECT *, json_extract(object, '$.items[*]') AS list
        FROM lines
        WHERE good AND folder = 'stars'
            AND (object ->> '$.paging.count') IS DISTINCT FROM '0'
    )
)
SELECT fetch_seq, item_index, request_id AS member_id, entry ->> 'type' AS star_type,
    entry ->> 'channel' AS channel_id,
    CASE WHEN lower(star_type) = 'message' THEN entry ->> '$.message.ts' END AS epoch_ts,
    CASE WHEN lower(star_type) = 'message' THEN entry ->> '$.message.user' END AS message_member_id
FROM entries
WHERE lower(entry ->> 'type') = 'channel'
    OR (lower(entry ->> 'type') = 'message' AND lower(entry ->> '$.message.type') = 'message')
