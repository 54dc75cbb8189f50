WITH months AS (
    SELECT date_trunc('month', departure)::DATE AS period, count(*) AS n_tickets,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue
    FROM tickets
    WHERE departure IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.total_revenue AS prior_year_revenue,
    (m.total_revenue - p.total_revenue)::DOUBLE / nullif(p.total_revenue, 0) AS growth,
    sum(m.total_revenue) OVER (PARTITION BY year(m.period) ORDER BY m.period)::DECIMAL(28, 2) AS year_to_date_revenue
FROM months m LEFT JOIN months p ON p.period = m.period - INTERVAL 1 YEAR
ORDER BY m.period
