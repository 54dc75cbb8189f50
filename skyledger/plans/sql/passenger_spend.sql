WITH favourites AS (
    SELECT passenger_id AS id, route_code AS top_route
    FROM sold
    WHERE route_code IS NOT NULL
    GROUP BY passenger_id, route_code
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY count(*) DESC, route_code) = 1
)
SELECT id AS passenger_id, count(ticket_id) AS n_tickets, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spend,
    avg(total_amount) AS avg_ticket_value, min(departure) AS first_departure, max(departure) AS last_departure,
    count(DISTINCT route_code) AS n_routes, top_route
FROM (SELECT DISTINCT id FROM passengers)
LEFT JOIN favourites USING (id)
LEFT JOIN sold ON sold.passenger_id = id
GROUP BY id, top_route
