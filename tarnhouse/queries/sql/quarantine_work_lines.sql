SELECT file_path, line_no, line_text,
    CASE
        WHEN work IS NULL THEN 'malformed'
        WHEN (work ->> 'title') IS NULL THEN 'missing_title'
        WHEN published IS NULL THEN 'missing_date'
        WHEN NOT regexp_full_match(published, '\d{4}-\d\d-\d\d') OR TRY_CAST(published AS DATE) IS NULL THEN 'bad_date'
    END AS reason
FROM (SELECT *, work ->> 'publication_date' AS published FROM {{landed_objects}})
WHERE reason IS NOT NULL
