SELECT class, if(twentieths IS NULL, NULL, least(greatest(twentieths * 5, 0), 100))::INT AS pct_from,
    count(*) AS n_tickets, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue,
    avg(total_amount) AS avg_ticket_value
FROM (
    SELECT *, ((airport_tax::DECIMAL(28, 2) + local_tax) * 2000)::HUGEINT
        // if(total_amount > 0, (total_amount::DECIMAL(28, 2) * 100)::HUGEINT, NULL) AS twentieths
    FROM sold
)
GROUP BY ALL
