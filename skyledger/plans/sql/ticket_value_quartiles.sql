WITH paid AS (
    SELECT class, total_amount, (total_amount::DECIMAL(28, 2) * 100)::DOUBLE AS cents
    FROM sold
    WHERE total_amount IS NOT NULL
), boxes AS (
    SELECT class, quantile_cont(cents, [0.25, 0.5, 0.75]) AS q FROM paid GROUP BY ALL
)
SELECT paid.class, count(*) AS n_tickets, min(total_amount) AS min_value,
    q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3, max(total_amount) AS max_value,
    count(*) FILTER (cents < q[1] - 1.5 * (q[3] - q[1]) OR cents > q[3] + 1.5 * (q[3] - q[1])) AS n_outliers
FROM paid JOIN boxes ON paid.class IS NOT DISTINCT FROM boxes.class
GROUP BY paid.class, q
