SELECT f.order_item_id, f.order_id, f.line_landed_at, o.order_landed_at
FROM fact_l f
JOIN (SELECT order_id, min(landed_at) AS order_landed_at FROM pedidos_l GROUP BY order_id) o
  ON f.order_id = o.order_id
WHERE f.line_landed_at < o.order_landed_at
