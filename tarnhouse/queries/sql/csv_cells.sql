-- One row per cell of each non-blank line; is_header marks a file's first line.
SELECT file_name, line_no, is_header, position::INTEGER AS position,
    CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END AS cell
FROM (
    SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
    FROM (
        SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
        FROM crossing_csv_lines
        WHERE NOT regexp_full_match(line_text, ' *')
    )
)
