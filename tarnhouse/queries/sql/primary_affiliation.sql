SELECT record_id, work_id, title, publication_date, cited_by_count,
    authorships[1].author.display_name AS primary_author,
    authorships[1].institutions[1].display_name AS primary_institution,
    authorships[1].institutions[1].country_code AS country
FROM {{valid_works}}
