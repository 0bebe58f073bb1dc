SELECT DISTINCT work_id, a.author.display_name AS author_name
FROM (SELECT work_id, unnest(authorships) AS a FROM {{current_works}})
WHERE author_name IS NOT NULL
