WITH fields AS (
    SELECT 'flights' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM flights)
    UNION ALL SELECT 'passengers' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM passengers)
    UNION ALL SELECT 'tickets' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM tickets)
), cells AS (
    SELECT 'flights' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM flights) ON COLUMNS(*))
    UNION ALL SELECT 'passengers' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM passengers) ON COLUMNS(*))
    UNION ALL SELECT 'tickets' AS "table", name AS "column", value[1] AS cell
        FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM tickets) ON COLUMNS(*))
)
SELECT "table", "column",
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS dtype,
    count(cells."column") - count(cell) AS "nulls", count(DISTINCT cell) + least("nulls", 1) AS n_unique,
    "nulls" / greatest(count(cells."column"), 1) AS null_rate
FROM fields LEFT JOIN cells USING ("table", "column")
GROUP BY "table", "column", column_type
ORDER BY null_rate DESC, "table", "column"
