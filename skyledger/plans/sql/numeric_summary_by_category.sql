SELECT row_number() OVER (ORDER BY avg(price) DESC NULLS FIRST, route_code NULLS LAST)::INT AS rank, route_code,
    count(*) AS n_rows, avg(price) AS avg_price, median(price::DOUBLE) AS median_price,
    min(price) AS min_price, max(price) AS max_price
FROM sold
GROUP BY route_code
QUALIFY rank <= 10
