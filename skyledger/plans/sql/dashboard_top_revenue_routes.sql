SELECT
    row_number() OVER (
        ORDER BY total_revenue DESC, route_code, route_origin, route_destination, distance_band
    )::INT AS rank,
    route_code, route_origin, route_destination, route_origin || ' -> ' || route_destination AS route,
    distance_band, n_tickets, total_revenue, avg_ticket_price
FROM route_revenue
WHERE route_code IN (
    SELECT route_code FROM master WHERE route_distance_band = 'medium' AND airplane_model_family = 'Airbus'
)
QUALIFY rank <= 10
