WITH spellings AS (
    SELECT port_code, port_name, state, count(*) AS row_count,
        [lower(strip_accents(trim(port_name, ' '))), lower(strip_accents(trim(state, ' ')))] AS folded
    FROM crossings_raw
    WHERE port_code IS NOT NULL
    GROUP BY port_code, port_name, state
), usual AS (
    FROM spellings
    WHERE port_name IS NOT NULL AND state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY port_code ORDER BY row_count DESC, port_name, state) = 1
)
SELECT port_code, s.port_name, s.state, usual.port_name AS usual_name, usual.state AS usual_state,
    CASE
        WHEN s.port_name IS NULL OR s.state IS NULL THEN 'incomplete'
        WHEN s.port_name = usual.port_name AND s.state = usual.state THEN 'usual'
        WHEN s.folded = usual.folded THEN 'respelt'
        ELSE 'conflict'
    END AS verdict,
    s.row_count
FROM spellings s LEFT JOIN usual USING (port_code)
