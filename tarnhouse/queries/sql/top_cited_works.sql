SELECT title, cited_by_count, author_names, institution_names
FROM {{clean_works}}
GROUP BY ALL
ORDER BY cited_by_count DESC, title, author_names, institution_names
LIMIT 20
