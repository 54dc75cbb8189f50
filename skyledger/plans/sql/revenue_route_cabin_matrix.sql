SELECT route_code, count(*) AS n_tickets,
    coalesce(sum(total_amount) FILTER (class = 'economy'), 0)::DECIMAL(28, 2) AS economy_revenue,
    coalesce(sum(total_amount) FILTER (class = 'premium'), 0)::DECIMAL(28, 2) AS premium_revenue,
    coalesce(sum(total_amount) FILTER (class = 'business'), 0)::DECIMAL(28, 2) AS business_revenue,
    coalesce(sum(total_amount) FILTER ((class IN ('economy', 'premium', 'business')) IS NOT TRUE), 0)::DECIMAL(28, 2)
        AS other_revenue,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue,
    (premium_revenue + business_revenue)::DOUBLE / nullif(total_revenue, 0) AS upper_cabin_share
FROM sold
GROUP BY route_code
