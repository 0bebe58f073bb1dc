-- Each non-blank landed line, with its text as work if it is one whole JSON object.
SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS work
FROM work_json_lines
WHERE NOT regexp_full_match(line_text, '\s*')
