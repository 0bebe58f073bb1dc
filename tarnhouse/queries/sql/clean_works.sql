SELECT work_id, title, publication_date, cited_by_count, is_open_access, open_access_status, author_names, institution_names
FROM {{valid_works}}
