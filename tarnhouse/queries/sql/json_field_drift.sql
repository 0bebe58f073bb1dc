WITH fields AS (
    SELECT work, unnest(json_keys(work)) AS field,
        try_strptime(regexp_extract(file_path, '^(\d{4}/\d\d/\d\d)/', 1), '%Y/%m/%d')::DATE AS day
    FROM {{landed_objects}}
)
SELECT field,
    CASE json_type(work, '/' || replace(replace(field, '~', '~0'), '/', '~1'))
        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'text'
        WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS kind,
    field IN (
        'id', 'title', 'publication_date', 'doi', 'authorships', 'concepts', 'open_access', 'cited_by_count'
    ) AS is_declared,
    count(*) AS line_count, min(day) AS first_date, max(day) AS last_date
FROM fields
GROUP BY ALL
