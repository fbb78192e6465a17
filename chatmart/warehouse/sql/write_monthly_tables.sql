-- Control totals of messages and reactions by monthly folder.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
months AS (
    SELECT message_id, CAST(strftime(day, '%Y%m') AS INTEGER) AS month_key FROM timed
),
written AS (
    SELECT message_id, true AS is_message, text FROM stored_messages
    UNION ALL
    SELECT message_id, false, NULL FROM stored_reactions
)
SELECT coalesce(month_key, 0) AS month_key, count(*) FILTER (is_message) AS messages,
    count(*) FILTER (NOT is_message) AS reactions, count(*) FILTER (is_message AND text IS NULL) AS null_texts,
    CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS text_chars
FROM written LEFT JOIN months USING (message_id)
GROUP BY 1
