SELECT fecha_pedido, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(total_pedido) AS DECIMAL(20,2)) AS SUM_TOTAL
FROM fact_ventas
WHERE date_key NOT IN (SELECT date_id FROM dim_fecha)
GROUP BY fecha_pedido
