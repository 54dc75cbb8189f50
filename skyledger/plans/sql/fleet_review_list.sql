SELECT *, (maintenance_flight_hours >= 4000) IS TRUE AS high_hours,
    (maintenance_takeoffs >= 2000) IS TRUE AS high_takeoffs, (use_ratio >= 2) IS TRUE AS heavy_use
FROM (
    SELECT *, total_flights / nullif(avg(total_flights) OVER (), 0) AS use_ratio
    FROM (
        SELECT aircraft_registration, model, maintenance_flight_hours, maintenance_takeoffs,
            (SELECT count(*) FROM clean_flights WHERE airplane = aircraft_registration) AS total_flights
        FROM clean_airplanes
    )
)
WHERE high_hours OR high_takeoffs OR heavy_use
