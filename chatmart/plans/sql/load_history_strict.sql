-- Each known channel's messages after a strict load, and how far its pages are complete.
WITH known AS (
    SELECT channel_id, (SELECT coalesce(arg_max(high_water, run_id), 0) FROM load_log) AS since
    FROM stored_channels WHERE channel_id <> 'Unknown'
),
pages AS (
    SELECT *, CASE WHEN has_more THEN messages[-1].ts ELSE oldest END AS reached
    FROM history_pages JOIN known USING (channel_id) WHERE ok
),
spans AS (
    SELECT channel_id, since, TRY_CAST(reached AS DECIMAL(20, 6)) AS opens,
        least(TRY_CAST(latest AS DECIMAL(20, 6)), 1483228800) AS closes
    FROM pages
    WHERE regexp_full_match(reached, '[0-9]{1,10}([.][0-9]{1,6})?')
        AND regexp_full_match(latest, '[0-9]{1,10}([.][0-9]{1,6})?')
),
ends AS (
    SELECT channel_id, since AS time FROM known
    UNION
    SELECT channel_id, closes FROM spans WHERE closes > since
),
complete AS (
    SELECT channel_id, min(time) AS complete_to
    FROM ends e
    WHERE NOT EXISTS (SELECT 1 FROM spans s WHERE s.channel_id = e.channel_id AND opens <= time AND time < closes)
    GROUP BY channel_id
),
merged AS (
    SELECT channel_id, member_id, epoch_ts FROM stored_messages
    UNION
    SELECT channel_id, coalesce(entry.user, ''), entry.ts
    FROM (SELECT channel_id, since, unnest(messages) AS entry FROM pages)
    WHERE lower(entry.type) = 'message' AND regexp_full_match(entry.ts, '[0-9]{1,10}([.][0-9]{1,6})?')
        AND TRY_CAST(entry.ts AS DECIMAL(20, 6)) > since AND TRY_CAST(entry.ts AS DECIMAL(20, 6)) <= 1483228800
)
SELECT channel_id, (SELECT count(*) FROM merged m WHERE m.channel_id = c.channel_id) AS messages,
    complete_to, min(complete_to) OVER () AS checkpoint
FROM complete c
