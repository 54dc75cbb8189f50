WITH items AS (
    SELECT unnest(['total', 'route', 'trend', 'cabin', 'origin', 'destination']) AS panel,
        unnest(['All', route_code, strftime(departure, '%Y-%m'), class, origin, destination]) AS item, total_amount
    FROM sold
    LEFT JOIN clean_routes USING (route_code)
    LEFT JOIN clean_airports o ON origin = o.iata_code
    LEFT JOIN clean_airports d ON destination = d.iata_code
    WHERE departure::DATE BETWEEN '2024-01-01' AND '2025-06-30' AND class IN ('premium', 'business')
        AND o.continent = 'Europe'
)
SELECT panel, item,
    row_number() OVER (PARTITION BY panel ORDER BY coalesce(sum(total_amount), 0) DESC, item)::INT AS rank,
    count(*) AS n_tickets, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue,
    avg(total_amount) AS avg_ticket_value
FROM items
GROUP BY panel, item
QUALIFY panel != 'route' OR rank <= 10
