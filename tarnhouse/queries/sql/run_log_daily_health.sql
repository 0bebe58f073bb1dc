WITH days AS (
    SELECT job_id, ended::DATE AS run_date,
        count(*) AS runs,
        count(*) FILTER (NOT succeeded) AS failed_runs,
        coalesce(sum(records_processed) FILTER (succeeded AND records_cleaned IS NOT NULL), 0)::BIGINT AS processed,
        coalesce(sum(records_cleaned) FILTER (succeeded AND records_processed IS NOT NULL), 0)::BIGINT AS cleaned,
        avg(duration) AS mean_seconds,
        max(duration) AS max_seconds
    FROM (SELECT *, TRY_CAST(regexp_extract(processing_duration_seconds, '^\d+(\.\d+)?$') AS DOUBLE) AS duration FROM {{logged_runs}})
    GROUP BY ALL
)
SELECT job_id, run_date, runs, failed_runs, processed AS records_processed, cleaned AS records_cleaned,
    (processed - cleaned) / nullif(processed, 0) AS loss_rate, mean_seconds, max_seconds
FROM days
