SELECT route_code, route_origin, route_destination, count(*) AS total_flights,
    avg(route_distance) AS avg_distance_km, avg(route_flight_minutes) AS avg_duration_min
FROM master
GROUP BY ALL
