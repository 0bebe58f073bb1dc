SELECT *,
    (sum(total) OVER (series RANGE INTERVAL 11 MONTHS PRECEDING))::BIGINT AS rolling_total,
    (count(*) OVER (series RANGE INTERVAL 11 MONTHS PRECEDING))::INTEGER AS months_present,
    max(total) OVER (series RANGE BETWEEN INTERVAL 12 MONTHS PRECEDING AND INTERVAL 12 MONTHS PRECEDING) AS year_ago_total
FROM {{monthly_totals}}
WINDOW series AS (PARTITION BY port_name, state, measure ORDER BY month)
