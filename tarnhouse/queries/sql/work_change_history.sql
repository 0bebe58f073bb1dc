WITH fetched AS (
    SELECT DISTINCT work_id, ingest_ts, record_id, title, cited_by_count, open_access_status
    FROM {{valid_works}}
    WHERE work_id IS NOT NULL
), marked AS (
    SELECT *,
        title IS DISTINCT FROM lag(title) OVER history
            OR cited_by_count IS DISTINCT FROM lag(cited_by_count) OVER history
            OR open_access_status IS DISTINCT FROM lag(open_access_status) OVER history AS changed
    FROM fetched
    WINDOW history AS (PARTITION BY work_id ORDER BY ingest_ts, record_id)
)
SELECT work_id, version::INTEGER AS version, title, cited_by_count, open_access_status,
    min(ingest_ts) AS valid_from,
    lead(min(ingest_ts)) OVER (PARTITION BY work_id ORDER BY version) AS valid_to,
    count(*) AS fetches
FROM (SELECT *, sum(changed::INTEGER) OVER (PARTITION BY work_id ORDER BY ingest_ts, record_id) AS version FROM marked)
GROUP BY work_id, version, title, cited_by_count, open_access_status
