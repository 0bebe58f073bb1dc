SELECT year(publication_date)::INTEGER AS year, count(*) AS row_count, count(DISTINCT work_id) AS work_count,
    min(publication_date) AS first_date, max(publication_date) AS last_date
FROM {{clean_works}}
GROUP BY ALL
