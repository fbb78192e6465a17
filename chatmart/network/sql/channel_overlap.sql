-- Each channel's five most similar channels by membership.
WITH memberships AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS size
    FROM (SELECT DISTINCT * FROM stored_channel_members WHERE member_id IS NOT NULL AND channel_id IS NOT NULL)
),
pairs AS (
    SELECT a.channel_id, b.channel_id AS other_channel_id, count(*) AS shared_members,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM memberships a JOIN memberships b ON a.member_id = b.member_id AND a.channel_id <> b.channel_id
    GROUP BY a.channel_id, b.channel_id, a.size, b.size
)
SELECT channel_id,
    CAST(row_number() OVER (PARTITION BY channel_id ORDER BY similarity DESC, other_channel_id) AS INTEGER) AS overlap_rank,
    other_channel_id, shared_members, similarity
FROM pairs
QUALIFY overlap_rank <= 5
