WITH raw_sizes ("table", raw_rows, "columns") AS (
    SELECT 'airplanes', count(*), (SELECT count(*)::INT FROM (DESCRIBE airplanes)) FROM airplanes
    UNION ALL SELECT 'airports', count(*), (SELECT count(*)::INT FROM (DESCRIBE airports)) FROM airports
    UNION ALL SELECT 'flights', count(*), (SELECT count(*)::INT FROM (DESCRIBE flights)) FROM flights
    UNION ALL SELECT 'passengers', count(*), (SELECT count(*)::INT FROM (DESCRIBE passengers)) FROM passengers
    UNION ALL SELECT 'routes', count(*), (SELECT count(*)::INT FROM (DESCRIBE routes)) FROM routes
    UNION ALL SELECT 'tickets', count(*), (SELECT count(*)::INT FROM (DESCRIBE tickets)) FROM tickets
), cells AS (
    SELECT 'airplanes' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM clean_airplanes) ON COLUMNS(*))
    UNION ALL SELECT 'airports' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM clean_airports) ON COLUMNS(*))
    UNION ALL SELECT 'flights' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM clean_flights) ON COLUMNS(*))
    UNION ALL SELECT 'passengers' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM clean_passengers) ON COLUMNS(*))
    UNION ALL SELECT 'routes' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM clean_routes) ON COLUMNS(*))
    UNION ALL SELECT 'tickets' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM (SELECT DISTINCT * FROM sold)) ON COLUMNS(*))
)
SELECT "table", raw_rows, count("column") // "columns" AS "rows", "columns",
    count("column") - count(cell) AS null_cells
FROM raw_sizes LEFT JOIN cells USING ("table")
GROUP BY "table", raw_rows, "columns"
