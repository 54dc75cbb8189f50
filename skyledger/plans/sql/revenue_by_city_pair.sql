SELECT o.city AS origin_city, o.country AS origin_country, d.city AS destination_city,
    d.country AS destination_country, count(DISTINCT route_code) AS n_routes, count(*) AS n_tickets,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue, avg(total_amount) AS avg_ticket_value
FROM sold
LEFT JOIN clean_routes USING (route_code)
LEFT JOIN clean_airports o ON origin = o.iata_code
LEFT JOIN clean_airports d ON destination = d.iata_code
GROUP BY ALL
