-- Each channel's versions over the exports.
WITH entries AS (
    SELECT fetch_seq, export_id, generate_subscripts(channels, 1) AS item_index, unnest(channels) AS entry
    FROM channel_pages
    WHERE ok
),
observations AS (
    SELECT entry.id AS channel_id, export_id,
        {'name': entry.name, 'topic': entry.topic.value, 'purpose': entry.purpose.value,
         'is_archived': entry.is_archived} AS state
    FROM entries
    WHERE entry.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry.id, export_id ORDER BY fetch_seq DESC, item_index DESC) = 1
),
versions AS (
    SELECT * FROM observations
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY channel_id ORDER BY export_id)
)
SELECT channel_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, state.*,
    export_id AS from_export, lead(export_id) OVER in_order AS until_export
FROM versions
WINDOW in_order AS (PARTITION BY channel_id ORDER BY export_id)
