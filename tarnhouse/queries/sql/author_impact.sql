SELECT author_name,
    count(*) AS works,
    count(*) FILTER (author_name = first_author) AS first_author_works,
    sum(cited)::BIGINT AS citations,
    (count(*) FILTER (cited >= n))::INTEGER AS h_index
FROM (
    SELECT author_name, authorships[1].author.display_name AS first_author, coalesce(cited_by_count, 0) AS cited,
        row_number() OVER (PARTITION BY author_name ORDER BY cited DESC) AS n
    FROM {{current_works}} JOIN {{work_authors}} USING (work_id)
)
GROUP BY ALL
