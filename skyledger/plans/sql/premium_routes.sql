SELECT *, total_revenue > median_revenue AND n_tickets <= median_tickets AS is_premium,
    n_tickets > median_tickets AND total_revenue <= median_revenue AS is_low_yield
FROM (
    SELECT *, median(n_tickets) OVER () AS median_tickets, median(total_revenue::DOUBLE) OVER () AS median_revenue
    FROM (
        SELECT route_code, count(*) AS n_tickets, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue,
            avg(total_amount) AS avg_ticket_value
        FROM sold
        WHERE route_code IS NOT NULL
        GROUP BY ALL
    )
)
