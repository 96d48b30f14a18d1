SELECT categoria, subcategoria, CAST(count(*) AS BIGINT) AS count
FROM sales_star GROUP BY categoria, subcategoria ORDER BY categoria NULLS FIRST
