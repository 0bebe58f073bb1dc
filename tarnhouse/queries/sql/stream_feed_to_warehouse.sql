SELECT *, (SELECT count(*) FROM works_raw) AS records_landed
FROM {{clean_works}}
