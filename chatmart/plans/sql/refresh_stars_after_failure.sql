-- The stars after the newest export has replaced those of the members whose fetch is complete.
WITH newest AS (
    SELECT DISTINCT * FROM star_pages WHERE export_id = (SELECT max(export_id) FROM star_pages)
),
complete AS (
    SELECT member_id FROM newest
    GROUP BY member_id
    HAVING bool_and(ok IS TRUE) AND list_has_all(list(page_no), generate_series(1, greatest(max(paging.pages), 1)))
),
entries AS (
    SELECT member_id, unnest(items) AS entry
    FROM newest SEMI JOIN complete USING (member_id)
    WHERE paging.count IS DISTINCT FROM 0
),
stars AS (
    SELECT member_id, entry.type AS star_type, entry.channel AS channel_id,
        CASE WHEN lower(entry.type) = 'message' THEN entry.message.ts END AS epoch_ts,
        CASE WHEN lower(entry.type) = 'message' THEN entry.message.user END AS message_member_id,
        false AS is_kept
    FROM entries
    WHERE lower(entry.type) = 'channel' OR (lower(entry.type) = 'message' AND lower(entry.message.type) = 'message')
    UNION ALL
    SELECT member_id, star_type, channel_id, epoch_ts, message_member_id, true
    FROM stored_stars ANTI JOIN complete USING (member_id)
)
SELECT * FROM stars SEMI JOIN stored_members USING (member_id) WHERE member_id <> 'Unknown'
