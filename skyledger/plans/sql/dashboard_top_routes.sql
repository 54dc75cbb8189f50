SELECT row_number() OVER (ORDER BY count(*) DESC, route_code, route_origin, route_destination)::INT AS rank,
    route_code, route_origin, route_destination, route_origin || ' -> ' || route_destination AS route,
    count(*) AS total_flights, avg(route_distance) AS avg_distance_km, avg(route_flight_minutes) AS avg_duration_min
FROM master
WHERE origin_continent = 'Europe'
GROUP BY route_code, route_origin, route_destination
QUALIFY rank <= 10
