SELECT row_number() OVER (ORDER BY total_revenue DESC, country, age_group, has_vip_card)::INT AS rank, *,
    total_revenue::DOUBLE / n_passengers AS revenue_per_passenger
FROM (
    SELECT country, age_group, has_vip_card, count(*) AS n_tickets, count(DISTINCT passenger_id) AS n_passengers,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue
    FROM sold_to
    WHERE matched
    GROUP BY ALL
)
QUALIFY rank <= 20
