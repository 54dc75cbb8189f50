SELECT flight_id, route_code, departure, airplane, total_seats, coalesce(n, 0) AS n_tickets,
    coalesce(amount, 0)::DECIMAL(28, 2) AS total_revenue,
    if(total_seats > 0, n_tickets / total_seats, NULL) AS load_factor,
    if(total_seats > 0, n_tickets > total_seats, NULL) AS is_oversold
FROM clean_flights
LEFT JOIN rich_airplanes ON airplane = aircraft_registration
LEFT JOIN (
    SELECT flight_id, route_code, departure, count(*) AS n, sum(total_amount) AS amount FROM sold GROUP BY ALL
) USING (flight_id, route_code, departure)
