SELECT year(date)::INTEGER AS year, count(*) AS row_count, sum(value)::BIGINT AS total_crossings,
    min(date) AS first_date, max(date) AS last_date
FROM {{clean_crossings}}
GROUP BY ALL
