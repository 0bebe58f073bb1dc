SELECT works.*
FROM {{backfill_from_pages}} works JOIN ingest_runs USING (run_id)
WHERE regexp_full_match(publication_date, '\d{4}-\d\d-\d\d')
    AND TRY_CAST(publication_date AS DATE) BETWEEN started_at::DATE - 30 AND started_at::DATE
