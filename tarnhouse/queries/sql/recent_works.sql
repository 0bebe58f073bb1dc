FROM (
    SELECT work_id, title, publication_date, cited_by_count,
        ((SELECT max(ingest_ts)::DATE FROM works_raw) - publication_date)::INTEGER AS age_days
    FROM {{current_works}}
)
WHERE age_days BETWEEN 0 AND 30
