SELECT DISTINCT work_id, c.display_name AS concept
FROM (SELECT work_id, unnest(concepts) AS c FROM {{current_works}})
WHERE concept IS NOT NULL
