-- The member table after all good directory pages are merged in.
WITH entries AS (
    SELECT fetch_seq, export_id,
        CAST(generate_subscripts(members, 1) - 1 AS INTEGER) AS item_index, unnest(members) AS entry
    FROM (SELECT DISTINCT * FROM member_pages WHERE ok)
),
listed AS (
    SELECT entry.id AS member_id, entry.name, entry.real_name, entry.tz AS time_zone,
        entry.profile.email, entry.profile.image_512 AS image_url, entry.is_deleted, entry.is_admin,
        entry.is_owner, entry.is_primary_owner, entry.is_bot
    FROM entries
    WHERE entry.id <> 'Unknown'
    QUALIFY row_number() OVER (PARTITION BY entry.id ORDER BY fetch_seq DESC, item_index DESC) = 1
)
SELECT * FROM listed
UNION ALL
SELECT * FROM stored_members ANTI JOIN listed USING (member_id) WHERE member_id <> 'Unknown'
UNION ALL
SELECT 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL, NULL, NULL, NULL, NULL
