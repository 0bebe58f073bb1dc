SELECT job_id, source_file, max(ended) AS last_run, last_success,
    count(*) FILTER (NOT succeeded AND (last_success IS NULL OR ended > last_success)) AS failures_since,
    date_diff('second', last_success, max(newest)) AS stale_seconds
FROM (
    SELECT *, max(ended) FILTER (succeeded) OVER (PARTITION BY job_id, source_file) AS last_success, max(ended) OVER () AS newest
    FROM {{logged_runs}}
)
GROUP BY job_id, source_file, last_success
