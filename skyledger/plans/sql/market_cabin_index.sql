WITH used AS (
    FROM sold_to WHERE country IS NOT NULL AND class IN ('economy', 'premium', 'business')
), shares AS (
    SELECT country, class, count(ticket_id) AS n_tickets,
        count(ticket_id) / sum(count(ticket_id)) OVER (PARTITION BY country) AS country_share,
        sum(count(ticket_id)) OVER (PARTITION BY class) / sum(count(ticket_id)) OVER () AS overall_share
    FROM (
        SELECT country, unnest(['economy', 'premium', 'business']) AS class FROM (SELECT DISTINCT country FROM used)
    )
    LEFT JOIN used USING (country, class)
    GROUP BY country, class
)
SELECT *, country_share / nullif(overall_share, 0) AS cabin_index FROM shares
