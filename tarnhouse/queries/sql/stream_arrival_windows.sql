SELECT time_bucket(INTERVAL 5 MINUTES, ingest_ts) AS window_start,
    count(*) AS records,
    count(*) FILTER (record_id NOT IN (SELECT record_id FROM {{valid_works}})) AS rejected,
    min(ingest_ts) AS first_ts,
    max(ingest_ts) AS last_ts
FROM works_raw
GROUP BY window_start
