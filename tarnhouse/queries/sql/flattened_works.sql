-- The cleaning rules for works, over a relation called raw. The nested columns are kept.
SELECT * REPLACE (TRY_CAST(publication_date AS DATE) AS publication_date, TRY_CAST(cited_by_count AS INTEGER) AS cited_by_count),
    id AS work_id,
    open_access.is_oa AS is_open_access,
    open_access.oa_status AS open_access_status,
    CASE WHEN authorships IS NOT NULL
        THEN coalesce(array_to_string([a.author.display_name FOR a IN authorships], ', '), '')
    END AS author_names,
    CASE WHEN len([1 FOR a IN authorships IF a.institutions IS NULL]) = 0
        THEN coalesce(array_to_string(list_filter(posts, lambda name, n: list_position(posts, name) = n), '; '), '')
    END AS institution_names
FROM (SELECT *, [i.display_name FOR i IN flatten([a.institutions FOR a IN authorships])] AS posts FROM raw)
WHERE title IS NOT NULL
    AND regexp_full_match(publication_date, '\d{4}-\d\d-\d\d')
    AND TRY_CAST(publication_date AS DATE) IS NOT NULL
