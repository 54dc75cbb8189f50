SELECT * EXCLUDE (codes),
    (SELECT coalesce(sum(n_tickets), 0) FROM route_revenue WHERE list_contains(codes, route_code))::BIGINT AS n_tickets,
    (SELECT coalesce(sum(total_revenue), 0) FROM route_revenue WHERE list_contains(codes, route_code))::DECIMAL(28, 2)
        AS total_revenue
FROM (
    SELECT origin_continent, route_distance_band, airplane_model_family, count(*) AS flights,
        count(DISTINCT [airplane]) AS aircraft, list(DISTINCT route_code) AS codes
    FROM master
    GROUP BY CUBE (origin_continent, route_distance_band, airplane_model_family)
    HAVING count(*) > 0
        AND (grouping(origin_continent) = 1 OR origin_continent IS NOT NULL)
        AND (grouping(route_distance_band) = 1 OR route_distance_band IS NOT NULL)
        AND (grouping(airplane_model_family) = 1 OR airplane_model_family IS NOT NULL)
)
