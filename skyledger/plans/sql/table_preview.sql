WITH fields AS (
    SELECT 'airplanes' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM airplanes)
    UNION ALL SELECT 'airports' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM airports)
    UNION ALL SELECT 'flights' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM flights)
    UNION ALL SELECT 'passengers' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM passengers)
    UNION ALL SELECT 'routes' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM routes)
    UNION ALL SELECT 'tickets' AS "table", column_name AS "column", column_type FROM (DESCRIBE FROM tickets)
), sizes ("table", total_rows) AS (
    SELECT 'airplanes', count(*) FROM airplanes
    UNION ALL SELECT 'airports', count(*) FROM airports
    UNION ALL SELECT 'flights', count(*) FROM flights
    UNION ALL SELECT 'passengers', count(*) FROM passengers
    UNION ALL SELECT 'routes', count(*) FROM routes
    UNION ALL SELECT 'tickets', count(*) FROM tickets
)
SELECT "table", total_rows, least(total_rows, 10000) AS loaded_rows, "columns", column_names, column_types
FROM sizes JOIN (
    SELECT "table", count(*)::INT AS "columns", string_agg("column", ',') AS column_names,
        string_agg(CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END, ',') AS column_types
    FROM fields
    GROUP BY ALL
) USING ("table")
