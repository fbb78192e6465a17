-- The landed lines that are unreadable or were refused.
WITH lines AS (
    SELECT *, coalesce(CAST(json_extract(object, '$.ok') AS VARCHAR) = 'true', false) AS good
    FROM (
        SELECT DISTINCT *,
            CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
        FROM landed_lines
    )
)
SELECT fetch_seq, folder, request_id,
    CASE WHEN object IS NULL THEN 'unreadable' ELSE 'not_ok' END AS reason,
    CASE WHEN json_type(object, '$.error') = 'VARCHAR' THEN object ->> 'error' END AS error,
    body
FROM lines
WHERE NOT good
