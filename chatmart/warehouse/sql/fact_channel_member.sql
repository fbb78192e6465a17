-- Each membership by name.
SELECT u.name AS user_name, u.real_name AS user_full_name, c.name AS channel_name
FROM stored_channel_members
LEFT JOIN stored_members u USING (member_id)
LEFT JOIN stored_channels c USING (channel_id)
