-- The good and bad lines of each folder.
WITH lines AS (
    SELECT *, coalesce(CAST(json_extract(object, '$.ok') AS VARCHAR) = 'true', false) AS good
    FROM (
        SELECT DISTINCT *,
            CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
        FROM landed_lines
    )
),
routed AS (
    SELECT folder, object,
        MAP {'members': 'members', 'channels': 'channels', 'user_groups': 'usergroups',
             'stars': 'items', 'history': 'messages'}[folder] AS payload,
        good AND payload IS NOT NULL AS accepted
    FROM lines
)
SELECT folder, count(*) FILTER (accepted) AS good_lines, count(*) FILTER (NOT accepted) AS bad_lines,
    CAST(coalesce(sum(json_array_length(object, '$.' || payload)) FILTER (accepted), 0) AS BIGINT) AS payload_items
FROM routed
GROUP BY folder
