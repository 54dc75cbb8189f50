SELECT route_code,
    ifnull(route_code, 'None') || ' (' || ifnull(route_origin, 'None')
        || ' -> ' || ifnull(route_destination, 'None') || ')' AS route_label,
    n_tickets, total_revenue,
    CASE
        WHEN abs(n_tickets) >= 1e9 THEN printf('%.2fB', n_tickets::DOUBLE / 1e9)
        WHEN abs(n_tickets) >= 1e6 THEN printf('%.2fM', n_tickets::DOUBLE / 1e6)
        WHEN abs(n_tickets) >= 1e3 THEN printf('%.1fK', n_tickets::DOUBLE / 1e3)
        ELSE replace(printf('%.0f', n_tickets::DOUBLE), '1000', '1,000')
    END AS tickets_label,
    '$' || CASE
        WHEN abs(total_revenue) >= 1e9 THEN printf('%.2fB', total_revenue::DOUBLE / 1e9)
        WHEN abs(total_revenue) >= 1e6 THEN printf('%.2fM', total_revenue::DOUBLE / 1e6)
        WHEN abs(total_revenue) >= 1e3 THEN printf('%.1fK', total_revenue::DOUBLE / 1e3)
        ELSE replace(printf('%.0f', total_revenue::DOUBLE), '1000', '1,000')
    END AS revenue_label
FROM route_revenue
