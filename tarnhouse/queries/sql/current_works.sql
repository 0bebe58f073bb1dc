FROM {{valid_works}}
WHERE work_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY ingest_ts DESC, record_id DESC) = 1
