WITH checks AS (
    SELECT aircraft_registration, unnest(['A', 'B']) AS check_type,
        unnest([max(maintenance_last_acheck), max(maintenance_last_bcheck)]) AS last_check
    FROM clean_airplanes
    WHERE aircraft_registration IS NOT NULL
    GROUP BY aircraft_registration
), flown AS (
    SELECT airplane, departure::DATE AS flown_on,
        (SELECT max(flight_minutes) FROM clean_routes WHERE route_code = f.route_code AND flight_minutes > 0) AS taken,
        (SELECT max(distance) FROM clean_routes WHERE route_code = f.route_code AND distance > 0) AS km
    FROM clean_flights f
    WHERE departure::DATE < '2026-01-01'
)
SELECT aircraft_registration, check_type, last_check, (DATE '2026-01-01' - last_check)::INT AS days_since,
    if(last_check IS NULL, NULL, count(airplane)) AS flights_since,
    if(last_check IS NULL, NULL, coalesce(sum(taken), 0) / 60) AS hours_since,
    if(last_check IS NULL, NULL, coalesce(sum(km), 0))::BIGINT AS distance_since_km
FROM checks LEFT JOIN flown ON airplane = aircraft_registration AND flown_on > last_check
GROUP BY aircraft_registration, check_type, last_check
