-- Each reaction with its reactor's names.
SELECT message_id, name AS user_name, real_name AS user_full_name, reaction_name
FROM stored_reactions LEFT JOIN stored_members USING (member_id)
