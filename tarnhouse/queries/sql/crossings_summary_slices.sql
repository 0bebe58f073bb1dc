SELECT grouping(state) = 0 AS by_state, grouping(border) = 0 AS by_border, grouping(measure) = 0 AS by_measure,
    state, border, measure,
    count(*) AS row_count, sum(value)::BIGINT AS total_crossings, count(DISTINCT port_name) AS num_ports
FROM {{clean_crossings}}
GROUP BY CUBE (state, border, measure)
HAVING count(*) > 0
