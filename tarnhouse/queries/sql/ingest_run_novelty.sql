WITH taken AS (
    SELECT run_id, position,
        id IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY started_at, run_id, position) = 1 AS is_new
    FROM {{ingest_works}} JOIN ingest_runs USING (run_id)
)
SELECT run_id, started_at, count(position) AS records_ingested, count(*) FILTER (is_new) AS new_works,
    new_works / nullif(records_ingested, 0) AS new_share
FROM ingest_runs LEFT JOIN taken USING (run_id)
GROUP BY run_id, started_at
