-- The connected components of mutual reactions.
WITH RECURSIVE between_members AS (
    SELECT message_id, r.member_id AS source, m.member_id AS target
    FROM stored_reactions r JOIN stored_messages m USING (message_id)
    WHERE r.member_id <> m.member_id AND r.member_id <> '' AND m.member_id <> ''
),
fans AS (
    SELECT source, target FROM between_members GROUP BY ALL HAVING count(DISTINCT message_id) >= 2
),
tied AS (
    SELECT * FROM fans a SEMI JOIN fans b ON a.source = b.target AND a.target = b.source
),
reach (member_id, origin) AS (
    SELECT source, source FROM tied
    UNION
    SELECT target, origin FROM reach JOIN tied ON source = member_id WHERE origin < target
),
circles AS (
    SELECT member_id, min(origin) AS circle_id FROM reach GROUP BY member_id
)
SELECT member_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size,
    (SELECT count(*) FROM tied WHERE source = member_id) AS ties
FROM circles
