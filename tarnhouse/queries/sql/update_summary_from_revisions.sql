SELECT state, border, measure,
    count(*) FILTER (NOT merged) AS rows_before,
    count(*) FILTER (merged) AS rows_after,
    (sum(value) FILTER (NOT merged))::BIGINT AS total_before,
    (sum(value) FILTER (merged))::BIGINT AS total_after
FROM (
    SELECT *, false AS merged FROM {{clean_crossings}}
    UNION ALL BY NAME
    SELECT *, true AS merged FROM {{merge_crossing_revisions}}
)
GROUP BY ALL
