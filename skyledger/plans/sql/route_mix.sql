SELECT route_distance_band AS distance_band, is_domestic_route, is_same_continent_route, count(*) AS total_flights,
    count(DISTINCT route_code) AS n_routes, count(*) / (SELECT count(*) FROM master) AS flight_share
FROM master
GROUP BY route_distance_band, is_domestic_route, is_same_continent_route
