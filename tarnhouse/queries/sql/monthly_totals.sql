SELECT port_name, state, measure, date_trunc('month', date)::DATE AS month, sum(value)::BIGINT AS total
FROM {{clean_crossings}}
WHERE value IS NOT NULL
GROUP BY ALL
