SELECT year(date)::INTEGER AS year, border,
    sum(value)::BIGINT AS total_crossings, count(DISTINCT port_name) AS num_ports, round(avg(value)) AS avg_per_record
FROM {{clean_crossings}}
GROUP BY ALL
ORDER BY ALL
