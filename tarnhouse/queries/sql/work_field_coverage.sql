SELECT ingest_ts::DATE AS ingest_date,
    count(*) AS records,
    count(*) FILTER (id IS NULL) AS no_id,
    count(*) FILTER (title IS NULL) AS no_title,
    count(*) FILTER (doi IS NULL) AS no_doi,
    count(*) FILTER (open_access.is_oa IS NULL) AS no_access_flag,
    count(*) FILTER (coalesce(authors, 0) = 0) AS no_authors,
    count(*) FILTER (coalesce(posts, 0) = 0) AS no_institutions,
    count(*) FILTER (posts > 0 AND null_lists > 0) AS institutions_lost
FROM (
    SELECT *,
        list_count([a.author.display_name FOR a IN authorships]) AS authors,
        list_count([i.display_name FOR i IN flatten([a.institutions FOR a IN authorships])]) AS posts,
        len([1 FOR a IN authorships IF a.institutions IS NULL]) AS null_lists
    FROM works_raw
)
GROUP BY ALL
