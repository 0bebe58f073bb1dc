SELECT DISTINCT work_id, title, publication_date, cited_by_count FROM {{clean_works}}
