SELECT month, open_access_status,
    count(*) AS works,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS month_share,
    count(*) FILTER (is_open_access) AS open_works,
    avg(cited_by_count) AS mean_citations,
    median(cited_by_count::DOUBLE) AS median_citations
FROM (SELECT *, date_trunc('month', publication_date)::DATE AS month FROM {{current_works}})
GROUP BY month, open_access_status
