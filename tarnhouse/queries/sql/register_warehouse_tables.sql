SELECT 'border_crossing' AS table_name, 'EXTERNAL' AS table_type, 'parquet' AS data_format, 9 AS column_count, count(*) AS row_count
FROM {{clean_crossings}}
UNION ALL
SELECT 'works', 'EXTERNAL', 'parquet', 8, count(*)
FROM {{clean_works}}
