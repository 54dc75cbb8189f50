SELECT country, count(*) AS n_tickets, count(DISTINCT passenger_id) AS n_passengers,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue,
    count(passenger_id) / nullif(n_passengers, 0) AS tickets_per_passenger,
    coalesce(sum(total_amount) FILTER (passenger_id IS NOT NULL), 0)::DOUBLE / nullif(n_passengers, 0)
        AS spend_per_passenger
FROM sold_to
GROUP BY country
