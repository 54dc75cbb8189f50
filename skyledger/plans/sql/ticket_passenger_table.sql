SELECT ticket_id, passenger_id, route_code, departure, class, total_amount, matched AS passenger_matched,
    country AS passenger_country, gender AS passenger_gender, age_group AS passenger_age_group,
    has_vip_card AS passenger_has_vip_card
FROM sold_to
