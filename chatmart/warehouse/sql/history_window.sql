-- The messages of the first quarter of 2016.
SELECT message_id, channel_id, member_id, epoch_ts, text
FROM stored_messages
WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    AND TRY_CAST(epoch_ts AS DECIMAL(20, 6)) > 1451606400
    AND TRY_CAST(epoch_ts AS DECIMAL(20, 6)) <= 1459468800
