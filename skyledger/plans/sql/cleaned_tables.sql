-- The cleaned and enriched tables that the other statements select from. A t_ column is its
-- namesake trimmed of Unicode white space, with placeholders turned into null.
WITH sold AS (
    SELECT ticket_id, passenger_id, t_flight_id AS flight_id, t_route_code AS route_code, departure,
        t_class AS class, t_seat AS seat, price, airport_tax, local_tax, total_amount
    FROM (
        SELECT *, nullif(regexp_replace(regexp_replace(
            COLUMNS(['flight_id', 'route_code', 'class', 'seat']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '^(NA|N/A|NULL|NONE|NAN)$', '', 'i'), '') AS 't_\0'
        FROM tickets
    )
),
clean_flights AS (
    SELECT DISTINCT t_flight_id AS flight_id, flight_leg, t_frequency AS frequency, t_route_code AS route_code,
        if(t_departure SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,9})?',
            try_cast(t_departure AS TIMESTAMP), NULL) AS departure,
        if(t_arrival SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,9})?',
            try_cast(t_arrival AS TIMESTAMP), NULL) AS arrival,
        t_airplane AS airplane, price_economy, price_premium, price_business
    FROM (
        SELECT *, nullif(regexp_replace(regexp_replace(
            COLUMNS(['flight_id', 'frequency', 'route_code', 'departure', 'arrival', 'airplane']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '^(NA|N/A|NULL|NONE|NAN)$', '', 'i'), '') AS 't_\0'
        FROM flights
    )
),
clean_passengers AS (
    SELECT DISTINCT id, t_firstnme AS firstnme, t_lastname AS lastname, t_gender AS gender,
        if(t_birth_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(t_birth_date AS DATE), NULL) AS birth_date,
        t_country AS country, t_vipcard AS vipcard
    FROM (
        SELECT *, nullif(regexp_replace(regexp_replace(
            COLUMNS(['firstnme', 'lastname', 'gender', 'birth_date', 'country', 'vipcard']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '^(NA|N/A|NULL|NONE|NAN)$', '', 'i'), '') AS 't_\0'
        FROM passengers
    )
),
clean_routes AS (
    SELECT DISTINCT t_route_code AS route_code, t_origin AS origin, t_destination AS destination,
        t_parent_route AS parent_route, leg_number, distance, flight_minutes
    FROM (
        SELECT *, nullif(regexp_replace(regexp_replace(
            COLUMNS(['route_code', 'origin', 'destination', 'parent_route']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '^(NA|N/A|NULL|NONE|NAN)$', '', 'i'), '') AS 't_\0'
        FROM routes
    )
),
clean_airplanes AS (
    SELECT DISTINCT t_aircraft_registration AS aircraft_registration, t_model AS model,
        seats_business, seats_premium, seats_economy, crew_members,
        if(t_build_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(t_build_date AS DATE), NULL) AS build_date,
        fuel_gallons_hour,
        if(t_maintenance_last_acheck SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(t_maintenance_last_acheck AS DATE), NULL)
            AS maintenance_last_acheck,
        if(t_maintenance_last_bcheck SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(t_maintenance_last_bcheck AS DATE), NULL)
            AS maintenance_last_bcheck,
        maintenance_takeoffs, maintenance_flight_hours, total_flight_distance
    FROM (
        SELECT *, nullif(regexp_replace(regexp_replace(
            COLUMNS(['aircraft_registration', 'model', 'build_date',
                'maintenance_last_acheck', 'maintenance_last_bcheck']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '^(NA|N/A|NULL|NONE|NAN)$', '', 'i'), '') AS 't_\0'
        FROM airplanes
    )
),
clean_airports AS (
    SELECT DISTINCT t_iata_code AS iata_code, t_airport AS airport, t_city AS city, t_country AS country,
        t_continent AS continent, t_timezone AS timezone, latitude, longitude, airport_tax
    FROM (
        SELECT *, nullif(regexp_replace(regexp_replace(
            COLUMNS(['iata_code', 'airport', 'city', 'country', 'continent', 'timezone']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '^(NA|N/A|NULL|NONE|NAN)$', '', 'i'), '') AS 't_\0'
        FROM airports
    )
),
rich_flights AS (
    SELECT *, departure::DATE AS departure_date, year(departure)::INT AS departure_year,
        month(departure)::INT AS departure_month, isodow(departure)::INT AS departure_weekday,
        hour(departure)::INT AS departure_hour, isodow(departure) > 5 AS is_weekend,
        date_sub('minute', departure, arrival) AS scheduled_duration_minutes
    FROM clean_flights
),
rich_passengers AS (
    SELECT *, floor((DATE '2026-01-01' - birth_date) / 365.25)::BIGINT AS age_years,
        CASE WHEN age_years < 18 THEN 'under 18' WHEN age_years < 35 THEN '18-34'
            WHEN age_years < 55 THEN '35-54' WHEN age_years >= 55 THEN '55+' END AS age_group,
        vipcard IS NOT NULL AS has_vip_card
    FROM clean_passengers
),
rich_routes AS (
    SELECT *,
        CASE WHEN distance < 1500 THEN 'short' WHEN distance < 4000 THEN 'medium'
            WHEN distance < 8000 THEN 'long' ELSE 'very long' END AS distance_band,
        flight_minutes / 60 AS flight_hours,
        if(flight_minutes > 0, round_even(distance::DOUBLE * 600 / flight_minutes, 0) / 10, NULL) AS average_speed,
        parent_route IS NOT NULL AS has_parent_route
    FROM clean_routes
),
rich_airplanes AS (
    SELECT *,
        coalesce(seats_business, 0)::BIGINT + coalesce(seats_premium, 0) + coalesce(seats_economy, 0) AS total_seats,
        (seats_business > 0) IS TRUE AS has_business_class, (seats_premium > 0) IS TRUE AS has_premium_class,
        CASE WHEN model ILIKE '%airbus%' THEN 'Airbus' WHEN model ILIKE '%boeing%' THEN 'Boeing'
            ELSE 'Other' END AS model_family
    FROM clean_airplanes
),
rich_airports AS (
    SELECT *, city || ' (' || iata_code || ')' AS airport_label,
        latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates,
        CASE WHEN airport_tax < 20 THEN 'low' WHEN airport_tax < 50 THEN 'medium' ELSE 'high' END AS airport_tax_band
    FROM clean_airports
),
master AS (
    SELECT f.*,
        r.route_code AS route_route_code, r.origin AS route_origin, r.destination AS route_destination,
        r.parent_route AS route_parent_route, r.leg_number AS route_leg_number, r.distance AS route_distance,
        r.flight_minutes AS route_flight_minutes, r.distance_band AS route_distance_band,
        r.flight_hours AS route_flight_hours, r.average_speed AS route_average_speed,
        r.has_parent_route AS route_has_parent_route,
        a.aircraft_registration AS airplane_aircraft_registration, a.model AS airplane_model,
        a.seats_business AS airplane_seats_business, a.seats_premium AS airplane_seats_premium,
        a.seats_economy AS airplane_seats_economy, a.crew_members AS airplane_crew_members,
        a.build_date AS airplane_build_date, a.fuel_gallons_hour AS airplane_fuel_gallons_hour,
        a.maintenance_last_acheck AS airplane_maintenance_last_acheck,
        a.maintenance_last_bcheck AS airplane_maintenance_last_bcheck,
        a.maintenance_takeoffs AS airplane_maintenance_takeoffs,
        a.maintenance_flight_hours AS airplane_maintenance_flight_hours,
        a.total_flight_distance AS airplane_total_flight_distance, a.total_seats AS airplane_total_seats,
        a.has_business_class AS airplane_has_business_class, a.has_premium_class AS airplane_has_premium_class,
        a.model_family AS airplane_model_family,
        o.iata_code AS origin_iata_code, o.airport AS origin_airport, o.city AS origin_city,
        o.country AS origin_country, o.continent AS origin_continent, o.timezone AS origin_timezone,
        o.latitude AS origin_latitude, o.longitude AS origin_longitude, o.airport_tax AS origin_airport_tax,
        o.airport_label AS origin_airport_label, o.has_coordinates AS origin_has_coordinates,
        o.airport_tax_band AS origin_airport_tax_band,
        d.iata_code AS destination_iata_code, d.airport AS destination_airport, d.city AS destination_city,
        d.country AS destination_country, d.continent AS destination_continent, d.timezone AS destination_timezone,
        d.latitude AS destination_latitude, d.longitude AS destination_longitude,
        d.airport_tax AS destination_airport_tax, d.airport_label AS destination_airport_label,
        d.has_coordinates AS destination_has_coordinates, d.airport_tax_band AS destination_airport_tax_band,
        o.country = d.country AS is_domestic_route, o.continent = d.continent AS is_same_continent_route
    FROM rich_flights f
    LEFT JOIN rich_routes r ON f.route_code = r.route_code
    LEFT JOIN rich_airplanes a ON f.airplane = a.aircraft_registration
    LEFT JOIN rich_airports o ON r.origin = o.iata_code
    LEFT JOIN rich_airports d ON r.destination = d.iata_code
),
route_revenue AS (
    SELECT route_code, origin AS route_origin, destination AS route_destination, distance_band,
        n_tickets, total_revenue, avg_ticket_price
    FROM (
        SELECT route_code, count(*) AS n_tickets, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue,
            avg(price) AS avg_ticket_price
        FROM sold
        GROUP BY ALL
    )
    LEFT JOIN rich_routes USING (route_code)
),
sold_to AS (
    SELECT sold.*, p.id IS NOT NULL AS matched, p.country, p.gender, p.age_group, p.has_vip_card
    FROM sold
    LEFT JOIN (FROM rich_passengers QUALIFY count(*) OVER (PARTITION BY id) = 1) p ON passenger_id = p.id
)
