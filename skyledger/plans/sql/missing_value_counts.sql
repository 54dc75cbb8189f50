WITH fields AS (
    SELECT 'raw' AS stage, 'airplanes' AS "table", column_name AS "column", column_type
        FROM (DESCRIBE FROM airplanes)
    UNION ALL SELECT 'raw' AS stage, 'airports' AS "table", column_name AS "column", column_type
        FROM (DESCRIBE FROM airports)
    UNION ALL SELECT 'raw' AS stage, 'flights' AS "table", column_name AS "column", column_type
        FROM (DESCRIBE FROM flights)
    UNION ALL SELECT 'raw' AS stage, 'passengers' AS "table", column_name AS "column", column_type
        FROM (DESCRIBE FROM passengers)
    UNION ALL SELECT 'raw' AS stage, 'routes' AS "table", column_name AS "column", column_type
        FROM (DESCRIBE FROM routes)
    UNION ALL SELECT 'raw' AS stage, 'tickets' AS "table", column_name AS "column", column_type
        FROM (DESCRIBE FROM tickets)
    UNION ALL SELECT 'clean' AS stage, 'airplanes' AS "table", column_name AS "column", column_type
        FROM (DESCRIBE FROM clean_airplanes)
    UNION ALL SELECT 'clean' AS stage, 'airports' AS "table", column_name AS "column", column_type
        FROM (DESCRIBE FROM clean_airports)
    UNION ALL SELECT 'clean' AS stage, 'flights' AS "table", column_name AS "column", column_type
        FROM (DESCRIBE FROM clean_flights)
    UNION ALL SELECT 'clean' AS stage, 'passengers' AS "table", column_name AS "column", column_type
        FROM (DESCRIBE FROM clean_passengers)
    UNION ALL SELECT 'clean' AS stage, 'routes' AS "table", column_name AS "column", column_type
        FROM (DESCRIBE FROM clean_routes)
    UNION ALL SELECT 'clean' AS stage, 'tickets' AS "table", column_name AS "column", column_type
        FROM (DESCRIBE FROM (SELECT DISTINCT * FROM sold))
), cells AS (
    SELECT 'raw' AS stage, 'airplanes' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM airplanes) ON COLUMNS(*))
    UNION ALL SELECT 'raw' AS stage, 'airports' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM airports) ON COLUMNS(*))
    UNION ALL SELECT 'raw' AS stage, 'flights' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM flights) ON COLUMNS(*))
    UNION ALL SELECT 'raw' AS stage, 'passengers' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM passengers) ON COLUMNS(*))
    UNION ALL SELECT 'raw' AS stage, 'routes' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM routes) ON COLUMNS(*))
    UNION ALL SELECT 'raw' AS stage, 'tickets' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM tickets) ON COLUMNS(*))
    UNION ALL SELECT 'clean' AS stage, 'airplanes' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM clean_airplanes) ON COLUMNS(*))
    UNION ALL SELECT 'clean' AS stage, 'airports' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM clean_airports) ON COLUMNS(*))
    UNION ALL SELECT 'clean' AS stage, 'flights' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM clean_flights) ON COLUMNS(*))
    UNION ALL SELECT 'clean' AS stage, 'passengers' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM clean_passengers) ON COLUMNS(*))
    UNION ALL SELECT 'clean' AS stage, 'routes' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM clean_routes) ON COLUMNS(*))
    UNION ALL SELECT 'clean' AS stage, 'tickets' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM (SELECT DISTINCT * FROM sold)) ON COLUMNS(*))
)
SELECT stage, "table", "column",
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS dtype,
    count(cells.stage) AS "rows", count(cells.stage) - count(cell) AS null_count,
    count(*) FILTER (cell SIMILAR TO '[\t-\r\x85\pZ]*') AS blank_string_count,
    null_count + blank_string_count AS missing_count, missing_count / nullif("rows", 0) AS missing_pct
FROM fields LEFT JOIN cells USING (stage, "table", "column")
GROUP BY stage, "table", "column", column_type
ORDER BY "table", missing_count DESC, "column", stage
