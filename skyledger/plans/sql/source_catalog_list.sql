SELECT rtrim(tabschema, ' ') AS schema_name, rtrim(tabname, ' ') AS table_name, tabtype AS table_type,
    count(*) OVER (PARTITION BY rtrim(tabschema, ' '), tabtype) AS n_objects
FROM catalog_objects
WHERE tabtype IN ('T', 'V') AND schema_name NOT SIMILAR TO 'SYS.*|NULLID|SQLJ'
ORDER BY schema_name, table_name
