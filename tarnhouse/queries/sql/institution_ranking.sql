WITH credits AS (
    SELECT DISTINCT work_id, institution_name FROM {{authorship_rows}} WHERE institution_name IS NOT NULL
)
SELECT institution_name,
    count(*) AS works,
    sum(part) AS fractional_works,
    sum(coalesce(cited_by_count, 0))::BIGINT AS citations,
    count(*) FILTER (is_open_access) AS open_works,
    rank() OVER (ORDER BY count(*) DESC) AS place
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY work_id) AS part FROM credits) JOIN {{current_works}} USING (work_id)
GROUP BY institution_name
