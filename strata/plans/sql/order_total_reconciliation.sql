, lines AS (SELECT DISTINCT * FROM detalle_pedidos),
valued AS (
  SELECT order_id,
         coalesce(cantidad > 0 AND precio_unitario > 0 AND descuento BETWEEN 0 AND 1, false) AS valid,
         CAST(cantidad AS DECIMAL(10,0)) * precio_unitario * (1 - descuento) AS value
  FROM lines
)
SELECT o.order_id, o.total_pedido, count(v.order_id) AS lines,
       count(v.order_id) FILTER (NOT v.valid) AS invalid_lines,
       coalesce(sum(v.value) FILTER (v.valid), 0) AS lines_total,
       o.total_pedido - coalesce(sum(v.value) FILTER (v.valid), 0) AS difference
FROM (SELECT DISTINCT order_id, total_pedido FROM pedidos) o
LEFT JOIN valued v ON v.order_id = o.order_id
GROUP BY o.order_id, o.total_pedido
