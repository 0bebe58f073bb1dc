WITH credits AS (
    SELECT work_id, author_name, publication_date, count(*) OVER (PARTITION BY work_id) AS n
    FROM {{work_authors}} JOIN {{current_works}} USING (work_id)
)
SELECT a.author_name AS author_a, b.author_name AS author_b,
    count(*) AS shared_works, sum(1 / (a.n - 1)) AS strength,
    min(a.publication_date) AS first_date, max(a.publication_date) AS last_date
FROM credits a JOIN credits b ON a.work_id = b.work_id AND a.author_name < b.author_name
GROUP BY ALL
