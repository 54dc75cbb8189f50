WITH in_view AS (
    FROM master WHERE route_distance BETWEEN 1500 AND 3999 AND airplane_model ILIKE '%airbus%'
), earned AS (
    FROM sold JOIN clean_routes USING (route_code) WHERE route_code IN (SELECT route_code FROM in_view)
)
SELECT count(*) AS flights, count(DISTINCT airplane) AS aircraft, (SELECT count(*) FROM earned) AS n_tickets,
    (SELECT coalesce(sum(total_amount), 0) FROM earned)::DECIMAL(28, 2) AS total_revenue,
    (
        SELECT ifnull(route_code, 'None') || ' (' || ifnull(route_origin, 'None')
            || ' -> ' || ifnull(route_destination, 'None') || ')'
        FROM in_view
        GROUP BY route_code, route_origin, route_destination
        ORDER BY count(*) DESC, route_code, route_origin, route_destination
        LIMIT 1
    ) AS top_route,
    (
        SELECT origin_continent FROM in_view GROUP BY origin_continent ORDER BY count(*) DESC, origin_continent LIMIT 1
    ) AS top_continent
FROM in_view
HAVING count(*) > 0
