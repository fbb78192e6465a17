-- Who mentions whom.
WITH mentions AS (
    SELECT message_id, member_id AS author_id,
        unnest(regexp_extract_all(text, '<@([A-Z0-9]+)(\|[^<>]*)?>', 1)) AS mentioned_id
    FROM stored_messages
    WHERE member_id <> ''
)
SELECT author_id, mentioned_id, name AS mentioned_name, count(*) AS mentions,
    count(DISTINCT message_id) AS messages
FROM mentions LEFT JOIN stored_members ON member_id = mentioned_id
GROUP BY ALL
