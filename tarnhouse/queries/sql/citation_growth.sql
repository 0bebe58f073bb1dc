SELECT work_id,
    count(DISTINCT record_id) AS fetches,
    first(cited_by_count ORDER BY ingest_ts, record_id) AS first_count,
    last(cited_by_count ORDER BY ingest_ts, record_id) AS last_count,
    last_count::BIGINT - first_count AS gain,
    gain / ((epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts))) / 86400e6) AS gain_per_day
FROM {{valid_works}}
WHERE work_id IS NOT NULL AND cited_by_count IS NOT NULL
GROUP BY work_id
HAVING max(ingest_ts) > min(ingest_ts)
