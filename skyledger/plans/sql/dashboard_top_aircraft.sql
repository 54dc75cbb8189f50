SELECT row_number() OVER (ORDER BY count(*) DESC, airplane, airplane_model)::INT AS rank, airplane, airplane_model,
    count(*) AS total_flights, sum(route_distance)::BIGINT AS total_distance_km,
    max(2026 - year(airplane_build_date))::INT AS aircraft_age_years,
    max(airplane_maintenance_flight_hours) AS maintenance_flight_hours
FROM master
WHERE origin_continent = 'Europe' AND route_distance BETWEEN 1500 AND 3999
GROUP BY airplane, airplane_model
QUALIFY rank <= 10
