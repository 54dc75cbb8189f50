SELECT *, n_tickets / sum(n_tickets) OVER () AS ticket_share,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0) AS revenue_share
FROM (
    SELECT CASE WHEN NOT matched THEN 'unknown' WHEN has_vip_card THEN 'vip' ELSE 'regular' END AS segment,
        count(*) AS n_tickets, count(DISTINCT passenger_id) AS n_passengers,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue, avg(total_amount) AS avg_ticket_value
    FROM sold_to
    GROUP BY ALL
)
