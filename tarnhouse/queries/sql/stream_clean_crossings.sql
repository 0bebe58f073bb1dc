SELECT *, year(date)::INTEGER AS year
FROM {{clean_crossings}}
