SELECT concept, (row_number() OVER (PARTITION BY concept ORDER BY cited_by_count DESC, work_id))::INTEGER AS place,
    work_id, title, cited_by_count
FROM {{current_works}} JOIN {{work_concepts}} USING (work_id)
WHERE cited_by_count IS NOT NULL
QUALIFY place <= 20
