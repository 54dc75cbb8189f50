WITH used AS (
    SELECT route_code, month(departure) AS month, ticket_id FROM sold
    WHERE route_code IS NOT NULL AND departure IS NOT NULL
), counts AS (
    SELECT route_code, month::INT AS month, count(ticket_id) AS n_tickets
    FROM (SELECT route_code, unnest(range(1, 13)) AS month FROM (SELECT DISTINCT route_code FROM used))
    LEFT JOIN used USING (route_code, month)
    GROUP BY ALL
)
SELECT *, n_tickets / avg(n_tickets) OVER (PARTITION BY route_code) AS seasonal_index,
    12 * sum(n_tickets) OVER (PARTITION BY month) / sum(n_tickets) OVER () AS network_index,
    row_number() OVER (PARTITION BY route_code ORDER BY n_tickets DESC, month) = 1 AS is_peak
FROM counts
