SELECT year(departure)::INT AS year, month(departure)::INT AS month, count(*) AS n_tickets,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue
FROM tickets
GROUP BY ALL
