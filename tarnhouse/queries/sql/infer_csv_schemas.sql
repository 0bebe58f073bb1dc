WITH cells AS {{csv_cells}}, types AS (
    SELECT file_name, position,
        CASE
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND TRY_CAST(cell AS DATE) IS NOT NULL) THEN 'date'
        END AS data_type
    FROM cells
    WHERE NOT is_header AND cell <> ''
    GROUP BY ALL
)
SELECT file_name, position, cell AS column_name, coalesce(data_type, 'string') AS data_type
FROM cells LEFT JOIN types USING (file_name, position)
WHERE is_header
