SELECT source, year(dated)::INT AS year, month(dated)::INT AS month, count(*) AS n_rows
FROM (
    SELECT 'tickets.departure' AS source, departure::DATE AS dated FROM tickets
    UNION ALL SELECT 'passengers.birth_date',
        try_cast(regexp_extract(birth_date, '^[\t-\r\x85\pZ]*(\d{4}-\d\d-\d\d)[\t-\r\x85\pZ]*$', 1) AS DATE)
    FROM passengers
)
GROUP BY ALL
ORDER BY ALL NULLS FIRST
