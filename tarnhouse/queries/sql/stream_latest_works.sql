SELECT work_id, record_id, ingest_ts, title, publication_date, cited_by_count, open_access_status
FROM {{current_works}}
