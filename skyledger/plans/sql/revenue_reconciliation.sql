WITH totals AS (
    SELECT route_code, count(*) FILTER (NOT once) AS n_tickets, count(*) FILTER (once) AS distinct_tickets,
        coalesce(sum(total_amount) FILTER (once), 0)::DECIMAL(28, 2) AS distinct_revenue,
        coalesce(sum(total_amount) FILTER (NOT once), 0)::DECIMAL(28, 2) AS total_revenue
    FROM (SELECT *, false AS once FROM sold UNION ALL SELECT DISTINCT *, true FROM sold)
    GROUP BY ALL
), judged AS (
    SELECT *, EXISTS (FROM clean_flights f WHERE f.route_code = t.route_code) AS flown,
        (SELECT greatest(count(*) - 1, 0)::INT FROM clean_routes r WHERE r.route_code = t.route_code) AS further
    FROM totals t
)
SELECT route_code, n_tickets, distinct_tickets, distinct_revenue,
    (total_revenue - distinct_revenue)::DECIMAL(28, 2) AS repeated_revenue, total_revenue,
    if(flown, total_revenue * further, 0)::DECIMAL(28, 2) AS multiplied_revenue,
    if(flown, 0, total_revenue)::DECIMAL(28, 2) AS unflown_revenue,
    (total_revenue + multiplied_revenue - unflown_revenue)::DECIMAL(28, 2) AS dashboard_revenue
FROM judged
