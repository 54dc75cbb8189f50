WITH flown AS (FROM sold JOIN clean_routes USING (route_code))
SELECT iata_code, city, latitude, longitude,
    (SELECT count(*) FROM flown WHERE origin = iata_code) AS departing_tickets,
    coalesce((SELECT sum(total_amount) FROM flown WHERE origin = iata_code), 0)::DECIMAL(28, 2) AS departing_revenue,
    (SELECT count(*) FROM flown WHERE destination = iata_code) AS arriving_tickets,
    coalesce((SELECT sum(total_amount) FROM flown WHERE destination = iata_code), 0)::DECIMAL(28, 2) AS arriving_revenue
FROM clean_airports
