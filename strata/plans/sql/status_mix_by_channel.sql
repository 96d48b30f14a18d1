SELECT canal_venta, estado_pedido, CAST(sum(total_pedido) AS DECIMAL(20,2)) AS SUM_TOTAL,
       CAST(sum(total_pedido) AS DOUBLE)
         / NULLIF(CAST(sum(sum(total_pedido)) OVER (PARTITION BY canal_venta) AS DOUBLE), 0)
         AS share
FROM sales_star GROUP BY canal_venta, estado_pedido
