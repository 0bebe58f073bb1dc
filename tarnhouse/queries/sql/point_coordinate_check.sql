SELECT port_name, state,
    CASE
        WHEN x IS NULL THEN if(placed, 'coordinates_only', 'neither')
        WHEN NOT placed THEN 'point_only'
        WHEN abs(x - longitude) <= 0.0001 AND abs(y - latitude) <= 0.0001 THEN 'same'
        ELSE 'different'
    END AS verdict,
    count(*) AS row_count
FROM (
    SELECT *,
        coalesce(NOT isnan(latitude) AND NOT isnan(longitude), false) AS placed,
        TRY_CAST(regexp_extract(point_text, '^POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', 1) AS DOUBLE) AS x,
        TRY_CAST(regexp_extract(point_text, '^POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', 2) AS DOUBLE) AS y
    FROM crossings_raw
)
GROUP BY ALL
