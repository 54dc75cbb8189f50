SELECT *, joined_rows = left_rows AS row_count_ok, unmatched_rows = 0 AS all_keys_matched
FROM (
    SELECT 'flights to routes', (SELECT count(*) FROM clean_flights), count(*), count(*) - count(found),
        (SELECT count(*) FROM (SELECT 1 FROM clean_routes GROUP BY route_code HAVING count(*) > 1))
    FROM clean_flights LEFT JOIN (SELECT *, 1 AS found FROM clean_routes) USING (route_code)
    UNION ALL SELECT 'flights to airplanes', (SELECT count(*) FROM clean_flights), count(*), count(*) - count(found),
        (SELECT count(*) FROM (SELECT 1 FROM clean_airplanes GROUP BY aircraft_registration HAVING count(*) > 1))
    FROM clean_flights LEFT JOIN (SELECT *, 1 AS found FROM clean_airplanes) ON airplane = aircraft_registration
    UNION ALL SELECT 'routes to origin airports',
        (SELECT count(*) FROM clean_routes), count(*), count(*) - count(found),
        (SELECT count(*) FROM (SELECT 1 FROM clean_airports GROUP BY iata_code HAVING count(*) > 1))
    FROM clean_routes LEFT JOIN (SELECT *, 1 AS found FROM clean_airports) ON origin = iata_code
    UNION ALL SELECT 'routes to destination airports',
        (SELECT count(*) FROM clean_routes), count(*), count(*) - count(found),
        (SELECT count(*) FROM (SELECT 1 FROM clean_airports GROUP BY iata_code HAVING count(*) > 1))
    FROM clean_routes LEFT JOIN (SELECT *, 1 AS found FROM clean_airports) ON destination = iata_code
    UNION ALL SELECT 'final flight dashboard table', (SELECT count(*) FROM clean_flights), count(*), NULL, NULL
    FROM master
) AS checks ("join", left_rows, joined_rows, unmatched_rows, duplicate_right_keys)
