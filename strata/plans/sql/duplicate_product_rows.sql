SELECT product_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (nombre_producto, categoria, subcategoria, precio_unitario, proveedor, stock_actual)) AS BIGINT) AS versions,
       product_id IN (SELECT product_id FROM dim_producto) AS in_dimension
FROM productos GROUP BY product_id HAVING count(*) >= 2
