SELECT *,
    sha256(json_object('state', state, 'border', border, 'measure', measure)::VARCHAR) AS document_id,
    json_object('state', state, 'border', border, 'measure', measure, 'total_crossings', total_crossings)::VARCHAR AS document
FROM {{export_crossings_summary}}
