WITH fields AS (
    SELECT 'airplanes' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM airplanes)
    UNION ALL SELECT 'airports' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM airports)
    UNION ALL SELECT 'flights' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM flights)
    UNION ALL SELECT 'passengers' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM passengers)
    UNION ALL SELECT 'routes' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM routes)
    UNION ALL SELECT 'tickets' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM tickets)
), cells AS (
    SELECT 'airplanes' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM airplanes) ON COLUMNS(*))
    UNION ALL SELECT 'airports' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM airports) ON COLUMNS(*))
    UNION ALL SELECT 'flights' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM flights) ON COLUMNS(*))
    UNION ALL SELECT 'passengers' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM passengers) ON COLUMNS(*))
    UNION ALL SELECT 'routes' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM routes) ON COLUMNS(*))
    UNION ALL SELECT 'tickets' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM tickets) ON COLUMNS(*))
)
SELECT "table", "column", min(number) AS min, avg(number) AS mean, median(number) AS median, max(number) AS max
FROM fields LEFT JOIN (SELECT *, try_cast(cell AS DOUBLE) AS number FROM cells) USING ("table", "column")
WHERE column_type SIMILAR TO 'INTEGER|BIGINT|DOUBLE|DECIMAL.*'
GROUP BY ALL
ORDER BY "table", "column"
