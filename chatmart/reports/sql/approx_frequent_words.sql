-- The words that make up more than 0.15% of a year's words.
WITH timed AS (
    SELECT *, make_timestamp(second * 1000000) AS moment, CAST(make_timestamp(second * 1000000) AS DATE) AS day
    FROM (
        SELECT *, TRY_CAST(split_part(epoch_ts, '.', 1) AS BIGINT) AS second
        FROM stored_messages
        WHERE regexp_full_match(epoch_ts, '[0-9]{1,10}([.][0-9]{1,6})?')
    )
),
words AS (
    SELECT CAST(year(day) AS INTEGER) AS year,
        lower(unnest(regexp_extract_all(regexp_replace(text, '<[^<>]*>', ' ', 'g'), '\p{L}+'))) AS word
    FROM timed
)
SELECT year, word, count(*) AS count_estimate,
    CAST(sum(count(*)) OVER (PARTITION BY year) AS BIGINT) AS total_words
FROM words
GROUP BY year, word
QUALIFY count_estimate > 0.0015 * total_words
