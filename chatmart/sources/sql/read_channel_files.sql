-- One row for each channel in the good lines of the channel directory.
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
        SELECT *, json_extract(object, '$.channels[*]') AS list
        FROM lines
        WHERE good AND folder = 'channels'
    )
)
SELECT fetch_seq, item_index, entry ->> 'id' AS channel_id, entry ->> 'name' AS name,
    CAST(entry ->> 'created' AS BIGINT) AS created_epoch, entry ->> 'creator' AS creator_member_id,
    entry ->> '$.topic.value' AS topic, entry ->> '$.topic.creator' AS topic_creator_member_id,
    entry ->> '$.purpose.value' AS purpose, entry ->> '$.purpose.creator' AS purpose_creator_member_id,
    CAST(entry ->> 'is_deleted' AS BOOLEAN) AS is_deleted,
    CAST(entry ->> 'is_archived' AS BOOLEAN) AS is_archived,
    CAST(entry ->> 'is_general' AS BOOLEAN) AS is_general,
    CAST(entry ->> 'is_member' AS BOOLEAN) AS is_member,
    CAST(coalesce(json_array_length(entry, '$.members'), 0) AS INTEGER) AS member_count
FROM entries
