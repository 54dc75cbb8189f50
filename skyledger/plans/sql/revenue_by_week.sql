SELECT date_trunc('week', departure)::DATE AS week_start, count(*) AS n_tickets,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue, avg(total_amount) AS avg_ticket_value
FROM tickets
GROUP BY ALL
