WITH ranked AS (
    SELECT year, measure,
        (row_number() OVER (PARTITION BY year, measure ORDER BY total DESC, port_name, state))::INTEGER AS place,
        port_name, state, total
    FROM (SELECT year(month)::INTEGER AS year, measure, port_name, state, sum(total)::BIGINT AS total FROM {{monthly_totals}} GROUP BY ALL)
)
SELECT this.*, prior.place AS previous_place
FROM ranked this
LEFT JOIN ranked prior ON prior.year = this.year - 1 AND prior.port_name = this.port_name
    AND prior.state IS NOT DISTINCT FROM this.state AND prior.measure IS NOT DISTINCT FROM this.measure
WHERE this.place <= 10
