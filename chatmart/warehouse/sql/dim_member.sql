-- The member view after the landed user directory is merged in.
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
),
listed AS (
    SELECT entry ->> 'id' AS member_id, entry ->> 'name' AS user_name,
        entry ->> 'real_name' AS user_full_name, entry ->> '$.profile.email' AS email,
        CAST(entry ->> 'is_admin' AS BOOLEAN) AS is_admin,
        CAST(entry ->> 'is_bot' AS BOOLEAN) AS is_bot,
        CAST(entry ->> 'is_deleted' AS BOOLEAN) AS is_deleted,
        CAST(entry ->> 'is_owner' AS BOOLEAN) AS is_owner,
        entry ->> 'tz' AS time_zone,
        CAST(entry ->> 'is_primary_owner' AS BOOLEAN) AS is_primary_owner
    FROM entries
    WHERE member_id <> 'Unknown'
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY fetch_seq DESC, item_index DESC) = 1
)
SELECT * FROM listed
UNION ALL
SELECT member_id, name, real_name, email, is_admin, is_bot, is_deleted, is_owner, time_zone, is_primary_owner
FROM stored_members ANTI JOIN listed USING (member_id)
WHERE member_id <> 'Unknown'
UNION ALL
SELECT 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL, NULL, NULL, NULL, 'Unknown', NULL
