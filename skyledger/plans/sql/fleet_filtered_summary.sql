SELECT model, count(*) AS n_aircraft,
    sum((SELECT count(*) FROM clean_flights WHERE airplane = aircraft_registration))::BIGINT AS total_flights,
    avg(total_seats) AS avg_seats, avg(2026 - year(build_date)) AS avg_age_years,
    avg(fuel_gallons_hour) AS avg_fuel_gallons_hour, avg(maintenance_flight_hours) AS avg_maintenance_flight_hours
FROM rich_airplanes
WHERE total_seats >= 60 AND year(build_date) <= 2015 AND maintenance_flight_hours >= 1000
GROUP BY model
