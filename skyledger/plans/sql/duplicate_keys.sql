SELECT "table", key_value, count(*) AS key_count
FROM (
    SELECT 'airplanes' AS "table", aircraft_registration AS key_value FROM clean_airplanes
    UNION ALL SELECT 'airports', iata_code FROM clean_airports
    UNION ALL SELECT 'passengers', id::VARCHAR FROM clean_passengers
    UNION ALL SELECT 'routes', route_code FROM clean_routes
    UNION ALL SELECT 'tickets', ticket_id::VARCHAR FROM (SELECT DISTINCT * FROM sold)
)
GROUP BY ALL
HAVING key_count > 1
