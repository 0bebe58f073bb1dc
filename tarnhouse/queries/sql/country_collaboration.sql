WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY country_code) AS works
    FROM (SELECT DISTINCT work_id, country_code FROM {{authorship_rows}} WHERE country_code IS NOT NULL)
)
SELECT a.country_code AS country_a, b.country_code AS country_b,
    count(*) AS shared_works, count(*) / (a.works + b.works - count(*)) AS overlap
FROM credits a JOIN credits b ON a.work_id = b.work_id AND a.country_code < b.country_code
GROUP BY country_a, country_b, a.works, b.works
