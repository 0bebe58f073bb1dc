SELECT run_id, count(*) AS pages, count(*) FILTER (bad) AS bad_pages, sum(len(results))::BIGINT AS works, final_page,
    coalesce(list_has_all(list(page_no) FILTER (NOT bad), range(1, final_page + 1)), false) AS complete
FROM (
    SELECT *, min(page_no) FILTER (NOT bad AND (len(results) = 0 OR NOT has_cursor)) OVER (PARTITION BY run_id) AS final_page
    FROM {{decoded_pages}}
)
GROUP BY run_id, final_page
