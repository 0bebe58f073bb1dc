SELECT DISTINCT *, try_strptime(run_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS ended, status = 'SUCCESS' AS succeeded
FROM job_runs
WHERE regexp_full_match(run_timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND ended IS NOT NULL
