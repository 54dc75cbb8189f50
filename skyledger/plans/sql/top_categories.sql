SELECT "column", row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value NULLS LAST)::INT AS rank,
    value, count(*) AS n_rows
FROM tickets UNPIVOT INCLUDE NULLS (value FOR "column" IN (flight_id, route_code, class, seat))
GROUP BY "column", value
QUALIFY rank <= 10
