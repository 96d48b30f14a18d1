SELECT product_key AS product_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(cantidad) AS BIGINT) AS units
FROM fact_ventas
WHERE product_key NOT IN (SELECT product_id FROM dim_producto)
GROUP BY product_key
