, order_ids AS (
  SELECT DISTINCT TRY_CAST(trim(order_id, E' \t\n\r\f') AS INTEGER) AS id FROM pedidos_raw
  WHERE regexp_full_match(order_id, '\s*[+-]?[0-9]+\s*')
),
customer_ids AS (
  SELECT DISTINCT customer_id AS id FROM clientes_typed
),
product_ids AS (
  SELECT DISTINCT TRY_CAST(trim(product_id, E' \t\n\r\f') AS INTEGER) AS id FROM productos_raw
  WHERE regexp_full_match(product_id, '\s*[+-]?[0-9]+\s*')
),
-- Every line with each copy of its order, or with none.
pairs AS (
  SELECT l.order_item_id, l.order_id, l.landing_file, l.product_id, l.cantidad, l.precio_unitario,
         l.descuento, o.order_id AS found, o.customer_id, o.total_pedido
  FROM detalle_pedidos_l l LEFT JOIN pedidos o ON o.order_id = l.order_id
),
reasons AS (
  SELECT order_item_id, order_id, landing_file, product_id, cantidad, precio_unitario, descuento, unnest([
    CASE WHEN order_id NOT IN (SELECT id FROM order_ids WHERE id IS NOT NULL) THEN 'order_unknown'
         WHEN found IS NULL THEN 'order_rejected' END,
    CASE WHEN product_id NOT IN (SELECT id FROM product_ids WHERE id IS NOT NULL) THEN 'product_unknown'
         WHEN product_id NOT IN (SELECT product_id FROM productos) THEN 'product_rejected' END,
    CASE WHEN found IS NULL THEN NULL
         WHEN customer_id NOT IN (SELECT id FROM customer_ids WHERE id IS NOT NULL) THEN 'customer_unknown'
         WHEN customer_id NOT IN (SELECT customer_id FROM clientes) THEN 'customer_rejected' END,
    CASE WHEN NOT coalesce(cantidad > 0, false) THEN 'cantidad_positive' END,
    CASE WHEN NOT coalesce(precio_unitario > 0, false) THEN 'precio_unitario_positive' END,
    CASE WHEN NOT coalesce(descuento BETWEEN 0 AND 1, false) THEN 'valid_descuento' END,
    CASE WHEN found IS NOT NULL AND NOT coalesce(total_pedido >= 0, false)
         THEN 'total_pedido_non_negative' END]) AS reason
  FROM pairs
),
why AS (
  SELECT order_item_id, order_id, product_id, cantidad, precio_unitario, descuento,
         list_sort(list(DISTINCT reason)) AS reasons
  FROM reasons WHERE reason IS NOT NULL
  GROUP BY ALL
),
delivered AS (
  SELECT r.order_item_id AS item_text, r.order_id AS order_text, r.landing_file,
         TRY_CAST(trim(r.order_item_id, E' \t\n\r\f') AS INTEGER) AS order_item_id,
         TRY_CAST(trim(r.order_id, E' \t\n\r\f') AS INTEGER) AS order_id,
         TRY_CAST(trim(r.product_id, E' \t\n\r\f') AS INTEGER) AS product_id,
         CASE WHEN regexp_full_match(r.cantidad, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(trim(r.cantidad, E' \t\n\r\f') AS INTEGER) END AS cantidad,
         TRY_CAST(trim(r.precio_unitario, E' \t\n\r\f') AS DECIMAL(10,2)) AS precio_unitario,
         TRY_CAST(trim(r.descuento, E' \t\n\r\f') AS DECIMAL(5,2)) AS descuento
  FROM detalle_pedidos_raw r WHERE r._rescued_data IS NULL
)
SELECT item_text, order_text, d.landing_file, w.reasons
FROM delivered d
JOIN why w ON w.order_item_id = d.order_item_id AND w.order_id = d.order_id AND w.product_id = d.product_id
  AND w.cantidad IS NOT DISTINCT FROM d.cantidad
  AND w.precio_unitario IS NOT DISTINCT FROM d.precio_unitario AND w.descuento IS NOT DISTINCT FROM d.descuento
WHERE NOT EXISTS (
  SELECT 1 FROM fact_ventas f
  WHERE f.order_item_id = d.order_item_id AND f.order_id = d.order_id AND f.product_key = d.product_id
    AND f.cantidad = d.cantidad AND f.precio_unitario = d.precio_unitario AND f.descuento = d.descuento)
UNION ALL
SELECT order_item_id, order_id, landing_file, ['rescued'] FROM detalle_pedidos_raw WHERE _rescued_data IS NOT NULL
