SELECT origin_continent,
    row_number() OVER (
        PARTITION BY origin_continent ORDER BY total_revenue DESC, route_code, origin, destination
    )::INT AS rank,
    route_code, origin, destination, n_tickets, total_revenue,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (PARTITION BY origin_continent), 0) AS revenue_share
FROM (
    SELECT continent AS origin_continent, route_code, origin, destination, count(*) AS n_tickets,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue
    FROM sold LEFT JOIN clean_routes USING (route_code) LEFT JOIN clean_airports ON origin = iata_code
    GROUP BY ALL
)
QUALIFY rank <= 10
