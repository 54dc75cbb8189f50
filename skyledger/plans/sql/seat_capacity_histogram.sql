SELECT model, (floor(total_seats / 10) * 10)::BIGINT AS bin_start, count(*) AS n_aircraft,
    sum((SELECT count(*) FROM clean_flights WHERE airplane = aircraft_registration))::BIGINT AS total_flights
FROM rich_airplanes
GROUP BY model, bin_start
