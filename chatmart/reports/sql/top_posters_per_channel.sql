-- The five most active authors of each channel.
WITH posts AS (
    SELECT channel_id, member_id, count(*) AS messages, sum(count(*)) OVER (PARTITION BY channel_id) AS total
    FROM stored_messages
    GROUP BY channel_id, member_id
)
SELECT channel_id,
    CAST(row_number() OVER (PARTITION BY channel_id ORDER BY messages DESC, member_id) AS INTEGER) AS poster_rank,
    member_id, name AS user_name, messages, messages / total AS share
FROM posts LEFT JOIN stored_members USING (member_id)
WHERE member_id <> ''
QUALIFY poster_rank <= 5
