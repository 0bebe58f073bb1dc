WITH counted AS (
    SELECT file_name, line_no, line_text, is_header, max(position) AS cells
    FROM {{csv_cells}} JOIN crossing_csv_lines USING (file_name, line_no)
    GROUP BY ALL
)
SELECT file_name, line.line_no, line.line_text, line.cells, head.cells AS header_cells,
    CASE
        WHEN line.line_text = head.line_text THEN 'repeated_header'
        WHEN line.cells < head.cells THEN 'too_few_cells'
        WHEN line.cells > head.cells THEN 'too_many_cells'
    END AS reason
FROM counted line JOIN counted head USING (file_name)
WHERE head.is_header AND NOT line.is_header AND reason IS NOT NULL
