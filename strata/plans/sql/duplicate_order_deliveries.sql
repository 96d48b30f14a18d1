SELECT order_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT landing_file) AS BIGINT) AS files,
       count(DISTINCT (customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido)) = 1 AS identical
FROM pedidos_l GROUP BY order_id HAVING count(*) >= 2
