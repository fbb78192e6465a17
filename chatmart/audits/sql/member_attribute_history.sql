-- Each member's versions over the exports.
WITH entries AS (
    SELECT fetch_seq, export_id,
        CAST(generate_subscripts(members, 1) - 1 AS INTEGER) AS item_index, unnest(members) AS entry
    FROM (SELECT DISTINCT * FROM member_pages WHERE ok)
),
observations AS (
    SELECT entry.id AS member_id, export_id,
        {'name': entry.name, 'real_name': entry.real_name, 'time_zone': entry.tz,
         'is_admin': entry.is_admin, 'is_deleted': entry.is_deleted} AS state
    FROM entries
    WHERE entry.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry.id, export_id ORDER BY fetch_seq DESC, item_index DESC) = 1
),
versions AS (
    SELECT * FROM observations
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY member_id ORDER BY export_id)
)
SELECT member_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, state.*,
    export_id AS from_export, lead(export_id) OVER in_order AS until_export
FROM versions
WINDOW in_order AS (PARTITION BY member_id ORDER BY export_id)
