SELECT work_id, title, publication_date, cited_by_count, is_open_access, open_access_status, author_names, institution_names,
    first_seen, last_seen
FROM {{current_works}}
JOIN (SELECT work_id, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen FROM {{valid_works}} GROUP BY ALL) USING (work_id)
