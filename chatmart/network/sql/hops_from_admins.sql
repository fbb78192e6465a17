-- Each member's distance from the nearest admin.
WITH RECURSIVE between_members AS (
    SELECT message_id, r.member_id AS source, m.member_id AS target
    FROM stored_reactions r JOIN stored_messages m USING (message_id)
    WHERE r.member_id <> m.member_id AND r.member_id <> '' AND m.member_id <> ''
),
links AS (
    SELECT DISTINCT unnest([source, target]) AS near, unnest([target, source]) AS far FROM between_members
),
reached (member_id, hops, nearest_admin_id) USING KEY (member_id) AS (
    SELECT member_id, 0, member_id FROM stored_members WHERE is_admin
    UNION ALL
    SELECT far, min(hops) + 1, min(nearest_admin_id)
    FROM reached JOIN links ON near = member_id
    WHERE far NOT IN (SELECT member_id FROM recurring.reached)
    GROUP BY far
)
SELECT member_id, hops, nearest_admin_id
FROM stored_members LEFT JOIN reached USING (member_id)
WHERE member_id <> 'Unknown'
