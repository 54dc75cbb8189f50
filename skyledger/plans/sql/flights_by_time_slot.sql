SELECT dimension, slot, count(*) AS total_flights, avg(scheduled_duration_minutes) AS avg_duration_minutes
FROM (
    SELECT unnest(['month', 'weekday', 'hour', 'weekend']) AS dimension,
        unnest([departure_month, departure_weekday, departure_hour, is_weekend::INT]) AS slot,
        scheduled_duration_minutes
    FROM rich_flights
)
GROUP BY ALL
