WITH lags AS (
    SELECT epoch_us(max(ingest_ts) OVER (ORDER BY record_id)) - epoch_us(ingest_ts) AS microseconds
    FROM (SELECT DISTINCT record_id, ingest_ts FROM works_raw)
), counts AS (
    SELECT delay_seconds,
        (SELECT count(*) FROM lags WHERE microseconds > delay_seconds * 1000000) AS late_records,
        (SELECT count(*) FROM lags) AS records
    FROM (SELECT unnest([0, 60, 300, 3600, 86400, 7 * 86400, 31 * 86400, 62 * 86400])::BIGINT AS delay_seconds)
)
SELECT *, late_records / nullif(records, 0) AS late_share
FROM counts
