SELECT
    row_number() OVER (
        ORDER BY total_revenue DESC, route_code, route_origin, route_destination, distance_band
    )::INT AS rank,
    *
FROM route_revenue
WHERE route_code IN (SELECT route_code FROM master WHERE origin_continent = 'Europe')
QUALIFY rank <= 100
