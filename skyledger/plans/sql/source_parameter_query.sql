SELECT route_code, count(*) AS n_rows, sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM tickets
WHERE class = 'business' AND year(departure) = 2024
GROUP BY ALL
