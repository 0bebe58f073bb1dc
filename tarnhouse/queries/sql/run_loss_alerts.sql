SELECT job_id, source_file, run_timestamp, records_processed, records_cleaned,
    records_cleaned / records_processed AS kept_share,
    sum(records_cleaned) OVER last_week / sum(records_processed) OVER last_week AS usual_share
FROM {{logged_runs}}
WHERE succeeded AND records_processed > 0 AND records_cleaned IS NOT NULL
WINDOW last_week AS (
    PARTITION BY job_id, source_file ORDER BY ended RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING
)
QUALIFY kept_share < 0.9 * usual_share
