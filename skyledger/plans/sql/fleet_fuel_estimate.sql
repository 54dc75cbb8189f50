SELECT CASE grouping(model, airplane) WHEN 0 THEN 'aircraft' WHEN 1 THEN 'model' ELSE 'fleet' END AS level,
    model, airplane, count(*) AS total_flights, coalesce(sum(distance), 0)::BIGINT AS total_distance_km,
    coalesce(sum(flight_minutes), 0) / 60 AS flight_hours,
    coalesce(sum(fuel_gallons_hour::BIGINT * flight_minutes), 0) / 60 AS fuel_gallons,
    count(*) - count(fuel_gallons_hour::BIGINT * flight_minutes) AS unrated_flights
FROM clean_flights
LEFT JOIN clean_routes USING (route_code)
LEFT JOIN clean_airplanes ON airplane = aircraft_registration
GROUP BY ROLLUP (model, airplane)
