SELECT DISTINCT airplane, airplane_model, airplane_build_date, airplane_maintenance_flight_hours,
    airplane_total_flight_distance, (2026 - year(airplane_build_date))::INT AS aircraft_age_years
FROM master
WHERE origin_continent = 'Europe'
