SELECT
    CASE grouping(country, age_group, has_vip_card, class)
        WHEN 15 THEN 'total' WHEN 7 THEN 'country' WHEN 13 THEN 'vip' WHEN 14 THEN 'cabin' ELSE 'segment'
    END AS panel,
    country, age_group, has_vip_card, class, count(*) AS n_tickets, count(DISTINCT passenger_id) AS n_passengers,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue,
    total_revenue::DOUBLE / n_passengers AS spend_per_passenger,
    if(panel = 'cabin', quantile_cont(total_amount::DOUBLE, 0.25), NULL) AS q1,
    if(panel = 'cabin', quantile_cont(total_amount::DOUBLE, 0.5), NULL) AS median,
    if(panel = 'cabin', quantile_cont(total_amount::DOUBLE, 0.75), NULL) AS q3
FROM sold_to
WHERE age_group IN ('18-34', '35-54') AND route_code IN (
    SELECT route_code FROM clean_routes JOIN clean_airports ON origin = iata_code WHERE continent = 'Europe'
)
GROUP BY GROUPING SETS ((), (country), (has_vip_card), (class), (country, age_group, has_vip_card))
HAVING count(*) > 0
