WITH winners AS (
    WITH raw AS (FROM crossing_revisions)
    SELECT port_name, state, port_code, border, date, measure, value, latitude, longitude, revision_id
    FROM {{cleaned_crossing_cells}}
    WHERE port_name IS NOT NULL AND value_text IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY port_name, state, measure, date ORDER BY uploaded_at DESC, revision_id DESC) = 1
)
FROM winners
UNION ALL
SELECT *, NULL
FROM {{clean_crossings}} old
ANTI JOIN winners ON old.port_name = winners.port_name AND old.date = winners.date
    AND old.state IS NOT DISTINCT FROM winners.state AND old.measure IS NOT DISTINCT FROM winners.measure
