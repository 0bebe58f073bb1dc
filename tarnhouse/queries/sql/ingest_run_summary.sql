SELECT run_id,
    CASE WHEN max(reason) = 'bad_page' THEN 'failed' ELSE 'success' END AS status,
    CASE WHEN max(reason) = 'bad_page' THEN 0 ELSE least(coalesce(max(taken), 0), 200) END::BIGINT AS records_ingested,
    concat(started_at::DATE - 30, ' to ', started_at::DATE) AS date_range,
    count(page_no) AS pages_read,
    coalesce(max(reason), 'no_more_pages') AS stop_reason
FROM ingest_runs LEFT JOIN {{pages_read}} USING (run_id)
GROUP BY run_id, started_at
