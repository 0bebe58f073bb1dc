WITH RECURSIVE claims AS (
    SELECT DISTINCT id, nullif(translate(trim(doi, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS doi
    FROM works_raw
    WHERE id IS NOT NULL
), reach (work_id, other) AS (
    SELECT id, id FROM claims
    UNION
    SELECT work_id, b.id FROM reach JOIN claims a ON a.id = other JOIN claims b ON b.doi = a.doi
)
SELECT work_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
