WITH bylines AS (
    SELECT work_id, generate_subscripts(authorships, 1) AS author_position, unnest(authorships) AS a FROM {{current_works}}
), posts AS (
    SELECT *, unnest(if(len(a.institutions) > 0, range(1, len(a.institutions) + 1), [0])) AS n FROM bylines
)
SELECT work_id, author_position::INTEGER AS author_position, n::INTEGER AS institution_position,
    a.author.display_name AS author_name,
    a.institutions[n].display_name AS institution_name,
    a.institutions[n].country_code AS country_code
FROM posts
