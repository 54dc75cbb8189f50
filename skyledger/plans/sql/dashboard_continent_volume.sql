SELECT origin_continent, count(*) AS total_flights, sum(route_distance)::BIGINT AS total_distance_km
FROM master
WHERE route_distance < 1500 AND airplane_model_family = 'Other'
GROUP BY ALL
