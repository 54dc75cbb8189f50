SELECT rtrim(tabschema, ' ') AS schema_name, tabtype AS table_type, count(*) AS n_objects
FROM catalog_objects
WHERE tabtype IN ('T', 'V') AND schema_name NOT SIMILAR TO 'SYS.*|NULLID|SQLJ'
GROUP BY ALL
