SELECT age_group, has_vip_card, class, count(*) AS n_tickets, count(*) / sum(count(*)) OVER segment AS class_share,
    count(*) = max(count(*)) OVER segment AS is_preferred
FROM sold_to
GROUP BY age_group, has_vip_card, class
WINDOW segment AS (PARTITION BY age_group, has_vip_card)
