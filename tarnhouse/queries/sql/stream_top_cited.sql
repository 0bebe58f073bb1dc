WITH best AS (
    FROM {{valid_works}}
    WHERE work_id IS NOT NULL AND cited_by_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY cited_by_count DESC, record_id DESC) = 1
)
SELECT (row_number() OVER (ORDER BY cited_by_count DESC, work_id))::INTEGER AS place,
    work_id, title, cited_by_count AS peak_citations
FROM best
QUALIFY place <= 20
