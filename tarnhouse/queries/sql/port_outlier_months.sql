SELECT *, median(total) OVER peers AS typical,
    CASE WHEN total > 3 * typical THEN 'high' WHEN 3 * total < typical THEN 'low' END AS direction
FROM {{monthly_totals}}
WINDOW peers AS (PARTITION BY port_name, state, measure, month(month))
QUALIFY count(*) OVER peers >= 5 AND typical > 0 AND direction IS NOT NULL
