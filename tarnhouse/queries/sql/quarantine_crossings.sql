WITH raw AS (FROM crossings_raw)
SELECT port_name, state, port_code, date_text, measure, value_text,
    CASE
        WHEN port_name IS NULL THEN 'missing_port'
        WHEN date_text IS NULL THEN 'missing_date'
        WHEN value_text IS NULL THEN 'missing_value'
        WHEN date IS NULL THEN 'bad_date'
        WHEN value IS NULL THEN 'bad_value'
    END AS reason,
    reason <> 'bad_value' AS dropped
FROM {{cleaned_crossing_cells}}
WHERE reason IS NOT NULL
