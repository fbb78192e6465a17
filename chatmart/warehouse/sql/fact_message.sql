-- Each message with its conformed ids and its date and time keys.
WITH messages AS (
    SELECT *, CASE WHEN regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?') THEN CAST(split_part(epoch_ts, '.', 1) AS BIGINT) END AS second
    FROM stored_messages
)
SELECT message_id, coalesce(u.member_id, 'Unknown') AS member_id,
    coalesce(c.channel_id, 'Unknown') AS channel_id, text AS message_text,
    make_timestamp(second * 1000000) AS event_ts, CAST(strftime(event_ts, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(second % 86400 AS INTEGER) AS time_key
FROM messages m
LEFT JOIN stored_members u ON u.member_id = m.member_id
LEFT JOIN stored_channels c ON c.channel_id = m.channel_id
