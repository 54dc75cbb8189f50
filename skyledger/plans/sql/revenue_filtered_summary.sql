SELECT d.country AS destination_country, count(*) AS n_tickets, count(DISTINCT route_code) AS n_routes,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue, avg(total_amount) AS avg_ticket_value
FROM sold
LEFT JOIN clean_routes USING (route_code)
LEFT JOIN clean_airports o ON origin = o.iata_code
LEFT JOIN clean_airports d ON destination = d.iata_code
WHERE departure::DATE BETWEEN '2024-01-01' AND '2025-06-30' AND class IN ('economy', 'premium')
    AND o.continent = 'Europe' AND distance >= 1000 AND total_amount > 0
    AND (sold.airport_tax::DECIMAL(28, 2) + local_tax) * 100
        BETWEEN total_amount::DECIMAL(28, 2) * 5 AND total_amount::DECIMAL(28, 2) * 40
GROUP BY ALL
