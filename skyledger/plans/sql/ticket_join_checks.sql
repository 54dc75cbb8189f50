SELECT *, joined_rows = left_rows AS row_count_ok, unmatched_rows = 0 AS all_keys_matched
FROM (
    SELECT 'tickets to routes', (SELECT count(*) FROM sold), count(*), count(*) - count(found),
        (SELECT count(*) FROM (SELECT 1 FROM clean_routes GROUP BY route_code HAVING count(*) > 1))
    FROM sold LEFT JOIN (SELECT *, 1 AS found FROM clean_routes) USING (route_code)
    UNION ALL SELECT 'tickets to passengers', (SELECT count(*) FROM sold), count(*), count(*) - count(found),
        (SELECT count(*) FROM (SELECT 1 FROM clean_passengers GROUP BY id HAVING count(*) > 1))
    FROM sold LEFT JOIN (SELECT *, 1 AS found FROM clean_passengers) ON passenger_id = id
    UNION ALL SELECT 'tickets to flight numbers', (SELECT count(*) FROM sold), count(*), count(*) - count(found),
        (SELECT count(*) FROM (SELECT 1 FROM clean_flights GROUP BY flight_id HAVING count(*) > 1))
    FROM sold LEFT JOIN (SELECT *, 1 AS found FROM clean_flights) USING (flight_id)
    UNION ALL SELECT 'tickets to flights', (SELECT count(*) FROM sold), count(*), count(*) - count(found),
        (SELECT count(*) FROM (SELECT 1 FROM clean_flights GROUP BY flight_id, route_code, departure HAVING count(*) > 1))
    FROM sold LEFT JOIN (SELECT *, 1 AS found FROM clean_flights) USING (flight_id, route_code, departure)
) AS checks ("join", left_rows, joined_rows, unmatched_rows, duplicate_right_keys)
