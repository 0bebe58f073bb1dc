WITH raw AS (
    SELECT unnest(from_json(work, '{
        "id": "VARCHAR", "title": "VARCHAR", "publication_date": "VARCHAR", "cited_by_count": "BIGINT",
        "authorships": [{"author": {"display_name": "VARCHAR"}, "institutions": [{"display_name": "VARCHAR"}]}],
        "open_access": {"is_oa": "BOOLEAN", "oa_status": "VARCHAR"}}'))
    FROM {{landed_objects}}
)
SELECT work_id, title, publication_date, cited_by_count, is_open_access, open_access_status, author_names, institution_names
FROM {{flattened_works}}
