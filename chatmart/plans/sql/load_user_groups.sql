-- The user groups of the newest complete listing.
WITH snapshot AS (
    SELECT max(export_id) AS export_id
    FROM (SELECT export_id FROM group_pages GROUP BY export_id HAVING bool_and(ok IS TRUE))
),
entries AS (
    SELECT fetch_seq, export_id,
        CAST(generate_subscripts(usergroups, 1) - 1 AS INTEGER) AS item_index, unnest(usergroups) AS entry
    FROM (SELECT DISTINCT * FROM group_pages WHERE export_id = (SELECT export_id FROM snapshot))
)
SELECT entry.id AS user_group_id, entry.name, entry.description, entry.handle
FROM entries
WHERE entry.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entry.id ORDER BY fetch_seq DESC, item_index DESC) = 1
