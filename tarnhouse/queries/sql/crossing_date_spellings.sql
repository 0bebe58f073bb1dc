WITH raw AS (FROM crossings_raw), parsed AS (
    SELECT date_text, date,
        CASE WHEN regexp_full_match(date_text, '[A-Za-z]{3} \d{4}') THEN try_strptime(date_text, '%b %Y')::DATE END AS short
    FROM {{cleaned_crossing_cells}}
)
SELECT
    CASE
        WHEN date_text IS NULL THEN 'missing'
        WHEN date IS NULL THEN if(short IS NULL, 'unreadable', 'MMM yyyy')
        WHEN date_text LIKE '%/%' THEN 'MM/yyyy'
        WHEN date_text LIKE '%-%' THEN 'yyyy-MM-dd'
        ELSE 'MMMM yyyy'
    END AS spelling,
    count(*) AS row_count,
    count(*) / (SELECT count(*) FROM raw) AS share,
    min(coalesce(date, short)) AS first_date,
    max(coalesce(date, short)) AS last_date
FROM parsed
GROUP BY spelling
