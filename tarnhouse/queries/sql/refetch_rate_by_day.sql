SELECT ingest_ts::DATE AS ingest_date,
    count(*) AS deliveries,
    count(DISTINCT record_id) AS fetches,
    count(DISTINCT id) AS works,
    count(DISTINCT id) FILTER (ingest_ts = first_seen) AS new_works,
    (fetches - new_works) / fetches AS refetch_rate
FROM (SELECT *, min(ingest_ts) OVER (PARTITION BY id) AS first_seen FROM works_raw WHERE id IS NOT NULL)
GROUP BY ingest_date
