-- Each channel's size, participation and status on 2016-07-01.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
posts AS (
    SELECT channel_id, count(*) AS messages, count(DISTINCT nullif(member_id, '')) AS posters,
        max(moment) AS last_message_at
    FROM timed
    GROUP BY channel_id
),
rosters AS (
    SELECT channel_id, count(DISTINCT member_id) AS members,
        count(DISTINCT member_id) FILTER (posted IS NULL) AS silent_members
    FROM stored_channel_members
    LEFT JOIN (SELECT DISTINCT channel_id, member_id, true AS posted FROM timed WHERE member_id <> '')
        USING (channel_id, member_id)
    GROUP BY channel_id
)
SELECT channel_id, name AS channel_name, coalesce(members, 0) AS members, coalesce(messages, 0) AS messages,
    coalesce(posters, 0) AS posters, coalesce(silent_members, 0) AS silent_members, last_message_at,
    CASE WHEN is_archived THEN 'archived'
        WHEN last_message_at >= TIMESTAMP '2016-04-02' THEN 'active' ELSE 'dormant' END AS status
FROM stored_channels LEFT JOIN posts USING (channel_id) LEFT JOIN rosters USING (channel_id)
WHERE channel_id <> 'Unknown'
