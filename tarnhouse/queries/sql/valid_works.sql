WITH raw AS (FROM works_raw)
FROM {{flattened_works}}
