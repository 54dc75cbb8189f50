WITH in_view AS (
    SELECT route_code, origin, o.country, o.airport_tax AS listed, total_amount,
        sold.airport_tax::DECIMAL(28, 2) + local_tax AS tax,
        (tax * 10000)::HUGEINT AS hundredfold_cents, (total_amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents
    FROM sold
    JOIN clean_routes USING (route_code)
    JOIN clean_airports o ON origin = o.iata_code
    WHERE o.continent = 'Europe' AND total_amount > 0 AND hundredfold_cents BETWEEN 10 * cents AND 50 * cents
), items AS (
    SELECT unnest(['total', 'country', 'airport', 'route', 'percent']) AS panel,
        unnest(['All', country, origin, route_code, (hundredfold_cents // (5 * cents) * 5)::VARCHAR]) AS item, *
    FROM in_view
)
SELECT panel, item, count(*) AS n_tickets, sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
    sum(tax)::DECIMAL(28, 2) AS total_tax, avg(tax) AS avg_ticket_tax, avg(listed) AS avg_listed_tax,
    total_tax::DOUBLE / total_revenue::DOUBLE AS tax_share
FROM items
GROUP BY panel, item
