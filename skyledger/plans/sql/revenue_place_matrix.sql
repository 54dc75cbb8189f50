PIVOT (
    SELECT origin_continent, revenue, if(spelling = 1, reached, reached || ' (' || spelling || ')') AS title
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY lower(reached) ORDER BY reached) AS spelling
        FROM (
            SELECT o.continent AS origin_continent, ifnull(d.continent, 'unknown') AS reached, total_amount AS revenue
            FROM sold
            LEFT JOIN clean_routes USING (route_code)
            LEFT JOIN clean_airports o ON origin = o.iata_code
            LEFT JOIN clean_airports d ON destination = d.iata_code
        )
    )
)
ON title USING coalesce(sum(revenue), 0)::DECIMAL(28, 2) GROUP BY origin_continent
