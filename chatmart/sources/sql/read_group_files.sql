-- One row for each user group in the good lines of the group listing.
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
        SELECT *, json_extract(object, '$.usergroups[*]') AS list
        FROM lines
        WHERE good AND folder = 'user_groups'
    )
)
SELECT fetch_seq, item_index, entry ->> 'id' AS user_group_id, entry ->> 'name' AS name,
    entry ->> 'description' AS description, entry ->> 'handle' AS handle,
    CAST(coalesce(json_array_length(entry, '$.users'), 0) AS INTEGER) AS user_count,
    CAST(coalesce(json_array_length(entry, '$.prefs.channels'), 0) AS INTEGER) AS channel_count
FROM entries
