SELECT port_name, state, sum(value)::BIGINT AS total
FROM {{clean_crossings}}
GROUP BY ALL
ORDER BY total DESC, port_name, state
LIMIT 10
