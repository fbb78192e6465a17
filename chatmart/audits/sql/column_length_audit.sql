-- The free-text values that exceed their column's width in UTF-16 code units.
WITH checked (table_name, column_name, length_limit, texts) AS (
    SELECT 'stored_members', 'name', 255, list(name) FROM stored_members
    UNION ALL SELECT 'stored_members', 'real_name', 255, list(real_name) FROM stored_members
    UNION ALL SELECT 'stored_members', 'time_zone', 255, list(time_zone) FROM stored_members
    UNION ALL SELECT 'stored_members', 'email', 255, list(email) FROM stored_members
    UNION ALL SELECT 'stored_members', 'image_url', 255, list(image_url) FROM stored_members
    UNION ALL SELECT 'stored_channels', 'name', 255, list(name) FROM stored_channels
    UNION ALL SELECT 'stored_channels', 'topic', 255, list(topic) FROM stored_channels
    UNION ALL SELECT 'stored_channels', 'purpose', 255, list(purpose) FROM stored_channels
    UNION ALL SELECT 'stored_reactions', 'reaction_name', 50, list(reaction_name) FROM stored_reactions
),
lengths AS (
    SELECT * EXCLUDE (texts),
        length(regexp_replace(unnest(list_append(texts, NULL)), '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS units
    FROM checked
)
SELECT table_name, column_name, length_limit, count(units) AS filled_rows,
    CAST(max(units) AS INTEGER) AS max_length, count(*) FILTER (units > length_limit) AS too_long
FROM lengths
GROUP BY ALL
