SELECT anio, trimestre, categoria, CAST(count(*) AS BIGINT) AS count,
       CAST(sum(total_pedido) AS DECIMAL(20,2)) AS SUM_TOTAL,
       CAST(sum(cantidad) AS BIGINT) AS SUM_QTY
FROM sales_star GROUP BY anio, trimestre, categoria
