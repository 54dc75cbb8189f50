WITH earned AS (
    FROM route_revenue WHERE route_code IN (SELECT route_code FROM master)
), figures (position, title, prefix, figure) AS (
    SELECT 1, 'Flights', '', count(*) FROM master
    UNION ALL SELECT 2, 'Total revenue', '$', coalesce(sum(total_revenue), 0) FROM earned
    UNION ALL SELECT 3, 'Tickets', '', coalesce(sum(n_tickets), 0)::BIGINT FROM earned
    UNION ALL SELECT 4, 'Aircraft in view', '', count(DISTINCT [airplane]) FROM master
)
SELECT position, title,
    prefix || CASE
        WHEN abs(figure) >= 1e9 THEN printf('%.2fB', figure::DOUBLE / 1e9)
        WHEN abs(figure) >= 1e6 THEN printf('%.2fM', figure::DOUBLE / 1e6)
        WHEN abs(figure) >= 1e3 THEN printf('%.1fK', figure::DOUBLE / 1e3)
        ELSE replace(printf('%.0f', figure::DOUBLE), '1000', '1,000')
    END AS text,
    NULL AS help
FROM figures
WHERE EXISTS (FROM master)
UNION ALL (
    SELECT 5, 'Top route', ifnull(route_origin, 'None') || ' -> ' || ifnull(route_destination, 'None'),
        ifnull(route_code, 'None') || ' (' || ifnull(route_origin, 'None')
        || ' -> ' || ifnull(route_destination, 'None') || ')'
    FROM master
    GROUP BY route_code, route_origin, route_destination
    ORDER BY count(*) DESC, route_code, route_origin, route_destination
    LIMIT 1
)
