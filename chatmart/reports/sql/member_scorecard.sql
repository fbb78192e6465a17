-- What each member wrote, gave, received and joined.
WITH received AS (
    SELECT message_id, m.member_id FROM stored_reactions JOIN stored_messages m USING (message_id)
)
SELECT member_id, name AS user_name,
    (SELECT count(*) FROM stored_messages WHERE member_id = u.member_id) AS messages,
    (SELECT count(DISTINCT channel_id) FROM stored_messages WHERE member_id = u.member_id) AS channels_posted,
    (SELECT count(DISTINCT channel_id) FROM stored_channel_members WHERE member_id = u.member_id) AS channels_joined,
    (SELECT count(*) FROM stored_reactions WHERE member_id = u.member_id) AS reactions_given,
    (SELECT count(*) FROM received WHERE member_id = u.member_id) AS reactions_received,
    (SELECT count(DISTINCT message_id) FROM received WHERE member_id = u.member_id) AS messages_with_reactions
FROM stored_members u
WHERE member_id <> 'Unknown'
