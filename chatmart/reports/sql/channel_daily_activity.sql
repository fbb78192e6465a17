-- Messages, authors and reactions by channel and day.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
counts AS (
    SELECT message_id, count(*) AS reactions FROM stored_reactions GROUP BY message_id
),
facts AS (
    SELECT coalesce(c.channel_id, 'Unknown') AS channel_id, c.name, coalesce(u.member_id, 'Unknown') AS member_id,
        day, year(day - INTERVAL 9 MONTH) AS began, coalesce(reactions, 0) AS reactions
    FROM timed t
    LEFT JOIN counts USING (message_id)
    LEFT JOIN stored_channels c ON c.channel_id = t.channel_id
    LEFT JOIN stored_members u ON u.member_id = t.member_id
)
SELECT channel_id, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key,
    CASE WHEN channel_id = 'Unknown' THEN 'Unknown' ELSE name END AS channel_name,
    dayname(day) AS day_of_week, printf('FY %02d/%02d', (began) % 100, (began + 1) % 100) AS fiscal_year,
    count(*) AS messages, count(DISTINCT member_id) AS authors, CAST(sum(reactions) AS BIGINT) AS reactions
FROM facts
GROUP BY ALL
