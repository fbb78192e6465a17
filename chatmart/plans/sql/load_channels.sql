-- The channel table after all good directory pages are merged in.
WITH entries AS (
    SELECT fetch_seq, export_id,
        CAST(generate_subscripts(channels, 1) - 1 AS INTEGER) AS item_index, unnest(channels) AS entry
    FROM (SELECT DISTINCT * FROM channel_pages WHERE ok)
),
listed AS (
    SELECT entry.id AS channel_id, entry.name, entry.created AS created_epoch,
        entry.creator AS creator_member_id,
        entry.topic.value AS topic, entry.topic.creator AS topic_creator_member_id,
        entry.purpose.value AS purpose, entry.purpose.creator AS purpose_creator_member_id,
        entry.is_deleted, entry.is_archived, entry.is_general, entry.is_member
    FROM entries
    WHERE entry.id <> 'Unknown'
    QUALIFY row_number() OVER (PARTITION BY entry.id ORDER BY fetch_seq DESC, item_index DESC) = 1
)
SELECT * FROM listed
UNION ALL
SELECT * FROM stored_channels ANTI JOIN listed USING (channel_id) WHERE channel_id <> 'Unknown'
UNION ALL
SELECT 'Unknown', 'Unknown', 0, 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL, NULL, NULL, NULL
