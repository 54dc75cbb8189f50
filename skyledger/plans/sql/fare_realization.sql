WITH list_fares AS (
    SELECT flight_id, route_code, departure, class, min(fare) AS fare
    FROM (
        SELECT flight_id, route_code, departure, unnest(['economy', 'premium', 'business']) AS class,
            unnest([price_economy, price_premium, price_business]) AS fare
        FROM clean_flights
    )
    WHERE fare > 0
    GROUP BY ALL
)
SELECT route_code, class, count(*) AS n_tickets, count(*) FILTER (compared) AS n_compared,
    count(*) FILTER (compared AND price < fare) AS n_below_list,
    coalesce(sum(price) FILTER (compared), 0)::DECIMAL(28, 2) AS paid_fares,
    coalesce(sum(fare) FILTER (compared), 0)::DECIMAL(28, 2) AS list_fares,
    paid_fares::DOUBLE / (sum(fare) FILTER (compared))::DOUBLE AS realization
FROM (
    SELECT *, fare IS NOT NULL AND price > 0 AS compared
    FROM sold LEFT JOIN list_fares USING (flight_id, route_code, departure, class)
)
GROUP BY route_code, class
