-- The default channels that a group's users have not joined.
WITH snapshot AS (
    SELECT max(export_id) AS export_id
    FROM (SELECT export_id FROM group_pages GROUP BY export_id HAVING bool_and(ok IS TRUE))
),
entries AS (
    SELECT fetch_seq, export_id,
        CAST(generate_subscripts(usergroups, 1) - 1 AS INTEGER) AS item_index, unnest(usergroups) AS entry
    FROM (SELECT DISTINCT * FROM group_pages WHERE export_id = (SELECT export_id FROM snapshot))
),
users AS (
    SELECT DISTINCT * FROM (SELECT entry.id AS user_group_id, unnest(entry.users) AS member_id FROM entries)
    WHERE user_group_id IS NOT NULL AND member_id IS NOT NULL
),
default_channels AS (
    SELECT DISTINCT *, true AS is_default
    FROM (SELECT entry.id AS user_group_id, unnest(entry.prefs.channels) AS channel_id FROM entries)
)
SELECT user_group_id, member_id, channel_id, u.name AS user_name, c.name AS channel_name
FROM users
JOIN default_channels USING (user_group_id)
JOIN stored_members u USING (member_id)
JOIN stored_channels c USING (channel_id)
ANTI JOIN stored_channel_members USING (member_id, channel_id)
WHERE u.is_deleted IS NOT TRUE AND c.is_archived IS NOT TRUE
