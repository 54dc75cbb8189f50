SELECT *, if(distance > 0, total_revenue::DOUBLE / distance, NULL) AS revenue_per_km,
    if(flight_minutes > 0, avg_ticket_value / flight_minutes, NULL) AS fare_per_minute
FROM (
    SELECT route_code, origin, destination, distance, flight_minutes,
        (SELECT count(*) FROM clean_flights f WHERE f.route_code = r.route_code) AS total_flights,
        (SELECT count(*) FROM sold t WHERE t.route_code = r.route_code) AS n_tickets,
        coalesce((SELECT sum(total_amount) FROM sold t WHERE t.route_code = r.route_code), 0)::DECIMAL(28, 2)
            AS total_revenue,
        (SELECT avg(total_amount) FROM sold t WHERE t.route_code = r.route_code) AS avg_ticket_value
    FROM clean_routes r
)
