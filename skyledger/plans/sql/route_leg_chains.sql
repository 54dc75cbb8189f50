WITH RECURSIVE legs AS (
    SELECT route_code, min(parent_route) AS parent, coalesce(min(distance), 0)::BIGINT AS distance
    FROM clean_routes
    WHERE route_code IS NOT NULL
    GROUP BY ALL
), walks AS (
    SELECT route_code, [route_code] AS visited, parent, distance FROM legs
    UNION ALL
    SELECT w.route_code, list_append(visited, l.route_code), l.parent, w.distance + l.distance
    FROM walks w JOIN legs l ON l.route_code = w.parent
    WHERE NOT list_contains(visited, l.route_code)
)
SELECT route_code,
    CASE WHEN parent IS NULL THEN 'ok' WHEN list_contains(visited, parent) THEN 'cycle' ELSE 'missing_parent' END
        AS status,
    if(parent IS NULL, visited[-1], NULL) AS root_route, if(parent IS NULL, len(visited), NULL)::INT AS depth,
    if(parent IS NULL, distance, NULL) AS chain_distance
FROM walks
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY route_code)
