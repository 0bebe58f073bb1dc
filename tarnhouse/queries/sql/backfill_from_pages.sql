SELECT run_id, page_no, position::INTEGER AS position,
    work ->> 'id' AS id,
    work ->> 'title' AS title,
    work ->> 'publication_date' AS publication_date,
    work ->> 'doi' AS doi,
    (work ->> 'cited_by_count')::BIGINT AS cited_by_count,
    (work ->> '$.open_access.is_oa')::BOOLEAN AS is_oa,
    json_array_length(work ->> 'authorships')::INTEGER AS authorship_count,
    json_array_length(work ->> 'concepts')::INTEGER AS concept_count
FROM (SELECT run_id, page_no, unnest(results) AS work, generate_subscripts(results, 1) AS position FROM {{decoded_pages}})
