SELECT country, age_group, has_vip_card, count(*) AS n_tickets, count(DISTINCT passenger_id) AS n_passengers,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue,
    total_revenue::DOUBLE / n_passengers AS revenue_per_passenger
FROM sold_to
WHERE NOT has_vip_card AND class IN ('premium', 'business')
GROUP BY country, age_group, has_vip_card
