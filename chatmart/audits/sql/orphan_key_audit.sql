-- The blank and unmatched ids of each link between the tables.
WITH uses (link_name, id, matched) AS (
    SELECT 'message_author', CAST(member_id AS VARCHAR), member_id IN (SELECT member_id FROM stored_members) FROM stored_messages
    UNION ALL
    SELECT 'reaction_member', CAST(member_id AS VARCHAR), member_id IN (SELECT member_id FROM stored_members) FROM stored_reactions
    UNION ALL
    SELECT 'membership_member', CAST(member_id AS VARCHAR), member_id IN (SELECT member_id FROM stored_members) FROM stored_channel_members
    UNION ALL
    SELECT 'channel_creator', CAST(creator_member_id AS VARCHAR), creator_member_id IN (SELECT member_id FROM stored_members) FROM stored_channels
    UNION ALL
    SELECT 'message_channel', CAST(channel_id AS VARCHAR), channel_id IN (SELECT channel_id FROM stored_channels) FROM stored_messages
    UNION ALL
    SELECT 'membership_channel', CAST(channel_id AS VARCHAR), channel_id IN (SELECT channel_id FROM stored_channels) FROM stored_channel_members
    UNION ALL
    SELECT 'reaction_message', CAST(message_id AS VARCHAR), message_id IN (SELECT message_id FROM stored_messages) FROM stored_reactions
),
links AS (
    SELECT unnest([
        'message_author', 'reaction_member', 'membership_member', 'channel_creator',
        'message_channel', 'membership_channel', 'reaction_message']) AS link_name
)
SELECT link_name, count(u.link_name) AS total_rows,
    count(u.link_name) FILTER (coalesce(id, '') = '') AS blank_rows,
    count(*) FILTER (id <> '' AND NOT matched) AS orphan_rows,
    count(DISTINCT id) FILTER (id <> '' AND NOT matched) AS orphan_ids
FROM links LEFT JOIN uses u USING (link_name)
GROUP BY link_name
