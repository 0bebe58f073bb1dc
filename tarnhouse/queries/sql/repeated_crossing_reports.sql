SELECT port_name, state, measure, date,
    count(*) AS row_count,
    count(DISTINCT value) AS distinct_values,
    coalesce(sum(value) - sum(DISTINCT value), 0)::BIGINT AS excess_total
FROM {{clean_crossings}}
GROUP BY ALL
HAVING count(*) > 1
