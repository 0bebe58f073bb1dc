WITH pages AS {{pages_read}}
FROM (
    SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY page_no, works.position))::INTEGER AS position,
        id, title, publication_date, doi, cited_by_count, authorship_count
    FROM {{recent_page_works}} works JOIN pages USING (run_id, page_no)
    WHERE run_id NOT IN (SELECT run_id FROM pages WHERE reason = 'bad_page')
)
WHERE position <= 200
