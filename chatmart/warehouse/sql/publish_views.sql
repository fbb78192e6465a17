-- The size of each reporting view.
SELECT 'fact_message' AS view_name, count(*) AS row_count, 7 AS column_count FROM stored_messages
UNION ALL SELECT 'dim_reaction_given', count(*), 4 FROM stored_reactions
UNION ALL SELECT 'dim_reaction_received', count(*), 3 FROM stored_messages SEMI JOIN stored_reactions USING (message_id)
UNION ALL SELECT 'dim_member', count(*), 10 FROM stored_members
UNION ALL SELECT 'dim_channel', count(*), 12 FROM stored_channels
UNION ALL SELECT 'fact_channel_member', count(*), 3 FROM stored_channel_members
UNION ALL SELECT 'dim_date', 1096, 20
UNION ALL SELECT 'dim_time', 86400, 8
