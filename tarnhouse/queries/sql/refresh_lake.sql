SELECT 'border_crossing' AS dataset,
    0::BIGINT AS records_ingested,
    (SELECT count(*) FROM crossings_raw) AS records_processed,
    (SELECT count(*) FROM {{clean_crossings}}) AS records_cleaned,
    'SUCCESS' AS status
UNION ALL
SELECT 'works', count(*), count(*) + (SELECT count(*) FROM works_raw), count(title) + (SELECT count(*) FROM {{clean_works}}), 'SUCCESS'
FROM {{ingest_works}}
