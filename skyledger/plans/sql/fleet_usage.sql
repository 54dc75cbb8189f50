SELECT airplane, airplane_model, count(*) AS total_flights,
    coalesce(sum(route_distance), 0)::BIGINT AS total_distance_km
FROM master
GROUP BY ALL
