-- Every copy of a message in the good history lines.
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
        SELECT *, json_extract(object, '$.messages[*]') AS list
        FROM lines
        WHERE good AND folder = 'history'
    )
)
SELECT fetch_seq, item_index, request_id AS channel_id, coalesce(entry ->> 'user', '') AS member_id,
    entry ->> 'ts' AS epoch_ts, coalesce(entry ->> 'text', '') AS text,
    CAST(len(json_extract(entry, '$.reactions[*].users[*]')) AS INTEGER) AS reaction_count
FROM entries
WHERE lower(entry ->> 'type') = 'message'
