SELECT *, row_number() OVER (PARTITION BY "filter" ORDER BY value)::INT AS position
FROM (
    SELECT DISTINCT "filter", value
    FROM master UNPIVOT (value FOR "filter" IN (origin_continent, route_distance_band, airplane_model_family))
)
