SELECT year(date)::INTEGER AS year, sum(value)::BIGINT AS total_crossings
FROM {{clean_crossings}}
GROUP BY ALL
ORDER BY ALL
