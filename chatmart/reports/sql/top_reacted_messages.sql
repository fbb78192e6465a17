-- The ten most reacted messages of each month.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
counts AS (
    SELECT message_id, count(*) AS reactions, count(DISTINCT member_id) AS reactors
    FROM stored_reactions
    GROUP BY message_id
),
favourites AS (
    SELECT message_id, reaction_name AS top_reaction
    FROM stored_reactions
    GROUP BY message_id, reaction_name
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY count(*) DESC, reaction_name) = 1
)
SELECT CAST(strftime(day, '%Y%m') AS INTEGER) AS month_key,
    CAST(row_number() OVER (PARTITION BY month_key ORDER BY reactions DESC, message_id) AS INTEGER) AS message_rank,
    message_id, c.name AS channel_name, u.name AS user_name, text, reactions, reactors, top_reaction
FROM timed
JOIN counts USING (message_id)
JOIN favourites USING (message_id)
LEFT JOIN stored_channels c USING (channel_id)
LEFT JOIN stored_members u USING (member_id)
QUALIFY message_rank <= 10
