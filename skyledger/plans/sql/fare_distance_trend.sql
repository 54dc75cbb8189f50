SELECT class, count(*) AS n_tickets,
    if(count(DISTINCT distance) > 1, regr_slope(total_amount, distance), NULL) AS slope,
    if(count(DISTINCT distance) > 1, regr_intercept(total_amount, distance), NULL) AS intercept,
    if(count(DISTINCT distance) > 1 AND count(DISTINCT total_amount) > 1, corr(total_amount, distance) ** 2, NULL)
        AS r_squared
FROM sold JOIN clean_routes USING (route_code)
WHERE total_amount > 0 AND distance > 0
GROUP BY ALL
