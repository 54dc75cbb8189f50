SELECT *, if(tax_share IS NULL, NULL, rank() OVER (ORDER BY tax_share DESC NULLS LAST))::INT AS burden_rank
FROM (
    SELECT route_code, origin, destination, count(*) AS n_tickets, sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
        (sum(airport_tax) + sum(local_tax))::DECIMAL(28, 2) AS total_tax,
        total_tax::DOUBLE / n_tickets AS avg_ticket_tax,
        if(total_revenue > 0, (total_tax * 100)::DOUBLE / (total_revenue * 100)::DOUBLE, NULL) AS tax_share
    FROM sold LEFT JOIN clean_routes USING (route_code)
    WHERE airport_tax IS NOT NULL AND local_tax IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY route_code, origin, destination
)
