-- The messages in channels named general that contain 'deploy'.
SELECT message_id, channel_id, member_id, epoch_ts, text
FROM stored_messages
WHERE contains(lower(text), 'deploy')
    AND channel_id IN (SELECT channel_id FROM stored_channels WHERE name = 'general')
