SELECT port_name, state, measure,
    (month + INTERVAL 1 MONTH)::DATE AS first_month,
    (resumed - INTERVAL 1 MONTH)::DATE AS last_month,
    (date_diff('month', month, resumed) - 1)::INTEGER AS missing_months
FROM (SELECT *, lead(month) OVER (PARTITION BY port_name, state, measure ORDER BY month) AS resumed FROM {{monthly_totals}})
WHERE missing_months > 0
