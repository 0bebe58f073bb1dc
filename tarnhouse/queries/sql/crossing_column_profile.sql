WITH cells AS (
    SELECT column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (latitude + 0.0 AS latitude, longitude + 0.0 AS longitude) FROM crossings_raw))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (DESCRIBE crossings_raw) LEFT JOIN cells USING (column_name)
GROUP BY ALL
