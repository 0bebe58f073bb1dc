WITH crossings AS (
    SELECT value IS NOT NULL AS count_is_readable,
        value >= 0 AS count_is_not_negative,
        port_name = trim(port_name, ' ') AS port_name_is_unpadded,
        state IS NOT NULL AS state_is_known,
        border IS NOT NULL AS border_is_known,
        measure IS NOT NULL AS measure_is_known,
        abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0) AS position_is_plausible
    FROM {{clean_crossings}}
), works AS (
    SELECT work_id IS NOT NULL AS id_is_known,
        trim(title, ' ') <> '' AS title_is_not_blank,
        cited_by_count IS NOT NULL AS citations_are_known,
        cited_by_count >= 0 AS citations_are_not_negative,
        is_open_access = (open_access_status <> 'closed') AS access_flag_fits_status,
        coalesce(author_names, '') <> '' AS authors_are_known
    FROM {{clean_works}}
), counts AS (
    SELECT 'border_crossing' AS table_name, *
    FROM (SELECT [count(COLUMNS(*)), count(CASE WHEN NOT COLUMNS(*) THEN 1 END)] FROM crossings)
    UNPIVOT (counts FOR rule IN (COLUMNS(*)))
    UNION ALL
    SELECT 'works', *
    FROM (SELECT [count(COLUMNS(*)), count(CASE WHEN NOT COLUMNS(*) THEN 1 END)] FROM works)
    UNPIVOT (counts FOR rule IN (COLUMNS(*)))
)
SELECT table_name, rule, counts[1] AS checked_rows, counts[2] AS failed_rows,
    failed_rows / nullif(checked_rows, 0) AS failed_share
FROM counts
