WITH covered AS (
    SELECT DISTINCT date_trunc('hour', started_at) AS start FROM ingest_runs WHERE started_by = 'schedule'
), gaps AS (
    SELECT start + INTERVAL 1 HOUR AS first_hour, lead(start) OVER (ORDER BY start) - INTERVAL 1 HOUR AS last_hour FROM covered
)
SELECT first_hour, last_hour,
    date_diff('hour', first_hour, last_hour) + 1 AS missed_hours,
    (SELECT count(*) FROM ingest_runs WHERE date_trunc('hour', started_at) BETWEEN first_hour AND last_hour) AS other_runs
FROM gaps
WHERE first_hour <= last_hour
