WITH cells AS (
    SELECT column_name AS "column", name IS NOT NULL AS present, value[1] AS cell,
        if(column_type IN ('VARCHAR', 'TIMESTAMP'), NULL, try_cast(cell AS DOUBLE)) AS number,
        CASE column_type WHEN 'VARCHAR' THEN cell WHEN 'TIMESTAMP' THEN cell[:19] END AS words
    FROM (DESCRIBE tickets)
    LEFT JOIN (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM tickets) ON COLUMNS(*)) ON name = column_name
)
SELECT "column", count(cell) AS count, count(*) FILTER (present AND cell IS NULL) AS null_count,
    avg(number) AS mean, stddev_samp(number - origin) AS std, min(number) AS min,
    list_sort(list(number))[floor(0.25 * (count(number) - 1) + 1.5)::BIGINT] AS q25,
    list_sort(list(number))[floor(0.50 * (count(number) - 1) + 1.5)::BIGINT] AS q50,
    list_sort(list(number))[floor(0.75 * (count(number) - 1) + 1.5)::BIGINT] AS q75,
    max(number) AS max, min(words) AS min_text, max(words) AS max_text
FROM (SELECT *, min(number) OVER (PARTITION BY "column") AS origin FROM cells)
GROUP BY "column"
