SELECT segmento, estado_pedido, CAST(count(*) AS BIGINT) AS count,
       CAST(sum(total_pedido) AS DECIMAL(20,2)) AS SUM_TOTAL
FROM sales_star GROUP BY segmento, estado_pedido
