-- The use of each emoji by month.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
monthly AS (
    SELECT date_trunc('month', day) AS month, reaction_name, count(*) AS reactions,
        count(DISTINCT r.member_id) AS reactors
    FROM stored_reactions r JOIN timed USING (message_id)
    GROUP BY ALL
)
SELECT CAST(strftime(m.month, '%Y%m') AS INTEGER) AS month_key, m.reaction_name, m.reactions, m.reactors,
    m.reactions / sum(m.reactions) OVER (PARTITION BY m.month) AS share,
    coalesce(p.reactions, 0) AS previous_reactions
FROM monthly m
LEFT JOIN monthly p ON p.reaction_name = m.reaction_name AND p.month = m.month - INTERVAL 1 MONTH
