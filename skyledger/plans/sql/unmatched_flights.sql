SELECT *
FROM (
    SELECT flight_id, route_code, departure, airplane,
        NOT EXISTS (FROM clean_routes r WHERE r.route_code = f.route_code) AS route_missing,
        NOT EXISTS (FROM clean_airplanes WHERE aircraft_registration = airplane) AS airplane_missing
    FROM clean_flights f
)
WHERE route_missing OR airplane_missing
