SELECT dataset, tier, "rows", "columns", counted, revenue::DECIMAL(28, 2) AS revenue
FROM (
    SELECT 'airplanes_clean', 'processed', count(*), 13, NULL, NULL FROM clean_airplanes
    UNION ALL SELECT 'airports_clean', 'processed', count(*), 9, NULL, NULL FROM clean_airports
    UNION ALL SELECT 'flights_clean', 'processed', count(*), 10, NULL, NULL FROM clean_flights
    UNION ALL SELECT 'passengers_clean', 'processed', count(*), 7, NULL, NULL FROM clean_passengers
    UNION ALL SELECT 'routes_clean', 'processed', count(*), 7, NULL, NULL FROM clean_routes
    UNION ALL SELECT 'master_flight_dashboard', 'processed', count(*), 71, NULL, NULL FROM master
    UNION ALL SELECT 'flights_by_route', 'output', count(*), 6, (SELECT count(*) FROM master), NULL
    FROM (SELECT DISTINCT route_code, route_origin, route_destination FROM master)
    UNION ALL SELECT 'flights_by_continent', 'output', count(*), 3, (SELECT count(*) FROM master), NULL
    FROM (SELECT DISTINCT origin_continent FROM master)
    UNION ALL SELECT 'fleet_usage', 'output', count(*), 4, (SELECT count(*) FROM master), NULL
    FROM (SELECT DISTINCT airplane, airplane_model FROM master)
    UNION ALL SELECT 'fleet_maintenance', 'output', count(*), 6, NULL, NULL
    FROM (
        SELECT DISTINCT airplane, airplane_model, airplane_build_date, airplane_maintenance_flight_hours,
            airplane_total_flight_distance
        FROM master
    )
    UNION ALL SELECT 'revenue_by_route', 'output', count(*), 7, coalesce(sum(n_tickets), 0)::BIGINT,
        coalesce(sum(total_revenue), 0)
    FROM route_revenue
    UNION ALL SELECT 'revenue_by_month', 'output', count(DISTINCT [year(departure), month(departure)]), 4, count(*),
        coalesce(sum(total_amount), 0)
    FROM sold
    UNION ALL SELECT 'revenue_by_class', 'output', count(DISTINCT [class]), 4, count(*), coalesce(sum(total_amount), 0)
    FROM sold
) AS datasets (dataset, tier, "rows", "columns", counted, revenue)
