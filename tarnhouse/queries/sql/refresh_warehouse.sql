SELECT *, (SELECT records_cleaned FROM {{refresh_lake}} WHERE dataset = 'works') AS works_rows
FROM {{export_crossings_summary}}
