-- Each run's pages up to the first that gives a reason to stop.
WITH counted AS (
    SELECT pages.*, sum(coalesce(recent, 0)) OVER (PARTITION BY run_id ORDER BY page_no) AS taken
    FROM {{decoded_pages}} pages
    LEFT JOIN (SELECT run_id, page_no, count(*) AS recent FROM {{recent_page_works}} GROUP BY ALL) USING (run_id, page_no)
), judged AS (
    SELECT run_id, page_no, taken,
        CASE
            WHEN bad THEN 'bad_page'
            WHEN len(results) = 0 THEN 'empty_page'
            WHEN taken >= 200 THEN 'cap'
            WHEN NOT has_cursor THEN 'no_cursor'
        END AS reason
    FROM counted
)
FROM judged
QUALIFY count(reason) OVER (PARTITION BY run_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
