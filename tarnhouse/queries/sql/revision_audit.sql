WITH raw AS (FROM crossing_revisions), winners AS (
    FROM {{cleaned_crossing_cells}}
    WHERE port_name IS NOT NULL AND value_text IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY port_name, state, measure, date ORDER BY uploaded_at DESC, revision_id DESC
    ) = 1
)
SELECT w.revision_id, w.uploaded_at, w.port_name, w.state, w.measure, w.date,
    count(h.date) AS replaced_rows, sum(h.value)::BIGINT AS old_total, w.value AS new_value,
    (coalesce(w.value, 0) - coalesce(sum(h.value), 0))::BIGINT AS change
FROM winners w
LEFT JOIN {{clean_crossings}} h
    ON w.port_name = h.port_name AND w.date = h.date
    AND w.state IS NOT DISTINCT FROM h.state AND w.measure IS NOT DISTINCT FROM h.measure
GROUP BY w.revision_id, w.uploaded_at, w.port_name, w.state, w.measure, w.date, w.value
