WITH departures AS (
    SELECT origin, count(*) AS n, count(airport_tax + local_tax) AS taxed, sum(airport_tax + local_tax) AS tax
    FROM sold JOIN clean_routes USING (route_code)
    GROUP BY ALL
)
SELECT CASE grouping(country, iata_code) WHEN 0 THEN 'airport' WHEN 1 THEN 'country' ELSE 'continent' END AS level,
    continent, country, iata_code, count(*) AS n_airports, avg(airport_tax) AS avg_airport_tax,
    coalesce(sum(n), 0)::BIGINT AS n_tickets, sum(tax)::DOUBLE / nullif(sum(taxed), 0) AS avg_ticket_tax
FROM clean_airports LEFT JOIN departures ON origin = iata_code
GROUP BY continent, ROLLUP (country, iata_code)
