SELECT route_code, origin, destination, distance, flight_minutes, total_flights,
    coalesce(n_tickets, 0) AS n_tickets, coalesce(revenue, 0)::DECIMAL(28, 2) AS total_revenue, avg_ticket_value,
    coalesce(revenue, 0) / distance AS revenue_per_km,
    if(flight_minutes > 0, avg_ticket_value / flight_minutes, NULL) AS fare_per_minute
FROM clean_routes
JOIN (
    SELECT route_code, count(*) AS total_flights
    FROM clean_flights
    GROUP BY route_code
    HAVING bool_or(frequency IN ('daily', 'weekdays'))
) USING (route_code)
LEFT JOIN (
    SELECT route_code, count(*) AS n_tickets, sum(total_amount) AS revenue, avg(total_amount) AS avg_ticket_value
    FROM sold
    GROUP BY route_code
) USING (route_code)
WHERE distance >= 1000 AND origin IN (SELECT iata_code FROM clean_airports WHERE continent = 'Europe')
