-- Each user group's monthly activity.
WITH snapshot AS (
    SELECT max(export_id) AS export_id
    FROM (SELECT export_id FROM group_pages GROUP BY export_id HAVING bool_and(ok IS TRUE))
),
entries AS (
    SELECT fetch_seq, export_id,
        CAST(generate_subscripts(usergroups, 1) - 1 AS INTEGER) AS item_index, unnest(usergroups) AS entry
    FROM (SELECT DISTINCT * FROM group_pages WHERE export_id = (SELECT export_id FROM snapshot))
),
users AS (
    SELECT DISTINCT * FROM (SELECT entry.id AS user_group_id, unnest(entry.users) AS member_id FROM entries)
    WHERE user_group_id IS NOT NULL AND member_id IS NOT NULL
),
default_channels AS (
    SELECT DISTINCT *, true AS is_default
    FROM (SELECT entry.id AS user_group_id, unnest(entry.prefs.channels) AS channel_id FROM entries)
),
timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
sizes AS (
    SELECT user_group_id, count(*) AS group_size FROM users GROUP BY user_group_id
)
SELECT user_group_id, CAST(strftime(day, '%Y%m') AS INTEGER) AS month_key, group_size,
    count(DISTINCT member_id) AS active_members, count(*) AS messages,
    count(is_default) AS default_channel_messages
FROM users
JOIN sizes USING (user_group_id)
JOIN timed USING (member_id)
LEFT JOIN default_channels USING (user_group_id, channel_id)
GROUP BY ALL
