SELECT state, border, measure, sum(value)::BIGINT AS total_crossings
FROM {{clean_crossings}}
GROUP BY ALL
ORDER BY total_crossings DESC, state, border, measure
