-- Each channel with the keys of its creation time.
WITH channels AS (
    SELECT *, CASE WHEN created_epoch BETWEEN 0 AND 9999999999 THEN created_epoch END AS second
    FROM stored_channels
)
SELECT channel_id, name AS channel_name, is_archived, is_deleted, is_general, purpose, topic,
    topic_creator_member_id, purpose_creator_member_id,
    make_timestamp(second * 1000000) AS created_ts, CAST(strftime(created_ts, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(second % 86400 AS INTEGER) AS time_key
FROM channels
