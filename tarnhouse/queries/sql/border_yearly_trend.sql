WITH totals AS (
    SELECT border, year, total_crossings FROM {{yearly_by_border}} WHERE total_crossings IS NOT NULL
)
SELECT this.*,
    (this.total_crossings - prior.total_crossings) / nullif(prior.total_crossings, 0) AS growth,
    this.total_crossings / nullif(sum(this.total_crossings) OVER (PARTITION BY this.year), 0) AS year_share,
    this.total_crossings = max(this.total_crossings) OVER (PARTITION BY this.border) AS is_peak
FROM totals this
LEFT JOIN totals prior ON prior.border IS NOT DISTINCT FROM this.border AND prior.year = this.year - 1
