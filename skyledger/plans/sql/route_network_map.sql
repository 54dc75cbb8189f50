SELECT origin, destination, o.latitude AS origin_latitude, o.longitude AS origin_longitude,
    d.latitude AS destination_latitude, d.longitude AS destination_longitude, count(*) AS total_flights,
    count(DISTINCT route_code) AS n_routes, min(departure) AS first_departure, max(departure) AS last_departure
FROM clean_flights
JOIN clean_routes USING (route_code)
JOIN rich_airports o ON origin = o.iata_code
JOIN rich_airports d ON destination = d.iata_code
WHERE o.has_coordinates AND d.has_coordinates
GROUP BY ALL
