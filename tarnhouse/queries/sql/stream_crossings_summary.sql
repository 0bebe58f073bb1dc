SELECT state, border, measure, sum(value)::BIGINT AS total_crossings, count(*) AS row_count, max(date) AS last_date
FROM {{clean_crossings}}
GROUP BY ALL
