SELECT class, count(*) AS n_tickets, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue,
    avg(price) AS avg_ticket_price
FROM sold
GROUP BY ALL
