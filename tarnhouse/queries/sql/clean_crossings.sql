WITH raw AS (FROM crossings_raw)
SELECT port_name, state, port_code, border, date, measure, value, latitude, longitude
FROM {{cleaned_crossing_cells}}
WHERE port_name IS NOT NULL AND value_text IS NOT NULL AND date IS NOT NULL
