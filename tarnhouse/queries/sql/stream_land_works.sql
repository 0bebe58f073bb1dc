SELECT ingest_ts::DATE AS ingest_date, record_id, id, title, publication_date, cited_by_count,
    len(authorships)::INTEGER AS authorship_count
FROM works_raw
