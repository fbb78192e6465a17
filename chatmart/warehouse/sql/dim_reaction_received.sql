-- Each message that has a reaction, with its author's names.
SELECT message_id, name AS user_name, real_name AS user_full_name
FROM stored_messages LEFT JOIN stored_members USING (member_id)
WHERE message_id IN (SELECT message_id FROM stored_reactions)
