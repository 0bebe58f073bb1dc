WITH raw AS (FROM crossings_raw), faulty AS (
    SELECT *, regexp_replace(trim(date_text, ' '), '[ T]\d\d:\d\d(:\d\d)?$', '') AS day_text, date IS NULL AS dropped
    FROM {{cleaned_crossing_cells}}
    WHERE port_name IS NOT NULL AND (date IS NULL OR value IS NULL)
), reread AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(day_text, '\d\d?/\d{4}') THEN try_strptime(day_text, '%m/%Y')
            WHEN regexp_full_match(day_text, '[A-Za-z]+ \d{4}') THEN try_strptime(day_text, ['%B %Y', '%b %Y'])
            WHEN regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(day_text, '%Y-%m-%d')
        END::DATE AS lenient_date,
        CASE WHEN regexp_full_match(value_text, ' *[+-]?[1-9]\d{0,2}(,\d{3})+(\.\d*)? *')
            THEN TRY_CAST(trunc(replace(value_text, ',', '')::DOUBLE) AS INTEGER)
            ELSE value
        END AS lenient_value
    FROM faulty
)
SELECT port_name, state, port_code, border, lenient_date AS date, measure, lenient_value AS value, latitude, longitude,
    CASE WHEN dropped THEN 'bad_date' ELSE 'bad_value' END AS reason, dropped
FROM reread
WHERE lenient_date IS NOT NULL AND lenient_value IS NOT NULL
