WITH totals AS (
    SELECT border, measure, date_trunc('month', date) AS month, sum(value) AS total
    FROM {{clean_crossings}}
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT border, measure, month(month)::INTEGER AS month_of_year,
    count(*) AS years, avg(total) AS mean_total, avg(total) / nullif(any_value(overall), 0) AS seasonal_index
FROM (SELECT *, avg(total) OVER (PARTITION BY border, measure) AS overall FROM totals)
GROUP BY ALL
