SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST((SELECT sum(total_pedido) FROM (SELECT DISTINCT order_id, total_pedido FROM fact_ventas))
            AS DECIMAL(20,2)) AS order_total,
       CAST(sum(total_pedido) AS DECIMAL(20,2)) AS line_total
FROM fact_ventas
