WITH dated AS (
    SELECT work_id, date_trunc('month', publication_date)::DATE AS month, count(*) OVER (PARTITION BY month) AS published
    FROM {{current_works}}
), shares AS (
    SELECT concept, month, count(*) AS works, count(*) / any_value(published) AS share
    FROM dated JOIN {{work_concepts}} USING (work_id)
    GROUP BY ALL
)
SELECT this.*,
    CASE WHEN (this.month - INTERVAL 1 MONTH)::DATE IN (SELECT month FROM dated) THEN coalesce(prior.share, 0) END AS previous_share
FROM shares this
LEFT JOIN shares prior ON prior.concept = this.concept AND prior.month = this.month - INTERVAL 1 MONTH
