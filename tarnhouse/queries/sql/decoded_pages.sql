SELECT run_id, page_no,
    page IS NULL AS bad,
    coalesce(page ->> '$.meta.next_cursor', '') <> '' AS has_cursor,
    coalesce(json_extract(page, '$.results[*]'), []) AS results
FROM (
    SELECT DISTINCT run_id, page_no, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS page
    FROM api_pages
)
