SELECT try_strptime(regexp_extract(file_path, '^(\d{4}/\d\d/\d\d)/', 1), '%Y/%m/%d')::DATE AS delivery_date,
    count(DISTINCT file_path) AS files_before,
    count(*) AS line_count,
    sum(strlen(line_text))::BIGINT AS byte_count,
    ceil(sum(strlen(line_text)) / (256 * 1024 * 1024))::BIGINT AS files_after
FROM work_json_lines
WHERE NOT regexp_full_match(line_text, ' *')
GROUP BY ALL
