SELECT model, route_code, count(*) AS total_flights, count(DISTINCT airplane) AS n_aircraft,
    sum(coalesce(seats_business, 0))::BIGINT AS business_seats,
    sum(coalesce(seats_premium, 0))::BIGINT AS premium_seats,
    sum(coalesce(seats_economy, 0))::BIGINT AS economy_seats,
    business_seats + premium_seats + economy_seats AS total_seats, total_seats / total_flights AS seats_per_flight
FROM clean_flights LEFT JOIN clean_airplanes ON airplane = aircraft_registration
GROUP BY model, route_code
