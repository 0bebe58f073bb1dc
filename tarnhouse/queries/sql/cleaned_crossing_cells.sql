-- The cleaning rules for crossings, over a relation called raw.
SELECT * EXCLUDE (number), CASE WHEN number BETWEEN -2147483648 AND 2147483647 THEN number END::INTEGER AS value
FROM (
    SELECT *,
        CASE
            WHEN regexp_full_match(date_text, '\d\d/\d{4}') THEN try_strptime(date_text, '%m/%Y')
            WHEN regexp_full_match(date_text, '[A-Za-z]+ \d{4}') THEN try_strptime(date_text, '%B %Y')
            WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_strptime(date_text, '%Y-%m-%d')
        END::DATE AS date,
        CASE WHEN regexp_full_match(value_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN trunc(TRY_CAST(value_text AS DOUBLE))
        END AS number
    FROM raw
)
