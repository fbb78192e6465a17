-- One row for each user in the good lines of the user directory.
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
        SELECT *, json_extract(object, '$.members[*]') AS list
        FROM lines
        WHERE good AND folder = 'members'
    )
)
SELECT fetch_seq, item_index, entry ->> 'id' AS member_id, entry ->> 'name' AS name,
    entry ->> 'real_name' AS real_name, entry ->> 'tz' AS time_zone,
    entry ->> '$.profile.email' AS email, entry ->> '$.profile.image_512' AS image_url,
    CAST(entry ->> 'is_deleted' AS BOOLEAN) AS is_deleted,
    CAST(entry ->> 'is_admin' AS BOOLEAN) AS is_admin,
    CAST(entry ->> 'is_owner' AS BOOLEAN) AS is_owner,
    CAST(entry ->> 'is_primary_owner' AS BOOLEAN) AS is_primary_owner,
    CAST(entry ->> 'is_bot' AS BOOLEAN) AS is_bot
FROM entries
