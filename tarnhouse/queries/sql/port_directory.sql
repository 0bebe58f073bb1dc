WITH ports AS (
    SELECT port_name, state, min(date) AS first_date, max(date) AS last_date,
        count(DISTINCT measure) AS measure_count, sum(value)::BIGINT AS total_crossings,
        first({latitude: latitude, longitude: longitude} ORDER BY date DESC, latitude DESC, longitude DESC)
            FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)) AS site
    FROM {{clean_crossings}}
    GROUP BY ALL
)
SELECT * EXCLUDE (site), site.latitude, site.longitude FROM ports
