SELECT 'clientes' AS table_name, r.rule_name, 'drop' AS action, CAST(r.v AS BIGINT) AS violations
FROM (SELECT
        count(*) FILTER (WHERE customer_id IS NULL) AS customer_id_not_null,
        count(*) FILTER (WHERE NOT coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z]+\.com'), false)) AS pattern_email,
        count(*) FILTER (WHERE NOT coalesce(segmento IN ('Retail', 'Premium'), false)) AS category_segmento
      FROM clientes_typed) UNPIVOT (v FOR rule_name IN (customer_id_not_null, pattern_email, category_segmento)) r
UNION ALL
SELECT 'productos', 'product_id_not_null', 'fail', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM productos_typed
UNION ALL
SELECT 'pedidos', r.rule_name, CASE WHEN r.rule_name LIKE 'valid%' THEN 'drop' ELSE 'fail' END, CAST(r.v AS BIGINT)
FROM (SELECT
        count(*) FILTER (WHERE order_id IS NULL) AS order_id_not_null,
        count(*) FILTER (WHERE customer_id IS NULL) AS customer_id_not_null,
        count(*) FILTER (WHERE NOT coalesce(estado_pedido IN ('completado', 'en_proceso', 'cancelado'), false)) AS valid_estado_pedido,
        count(*) FILTER (WHERE fecha_pedido IS NULL) AS valid_fecha_pedido
      FROM pedidos_typed) UNPIVOT (v FOR rule_name IN (order_id_not_null, customer_id_not_null, valid_estado_pedido, valid_fecha_pedido)) r
UNION ALL
SELECT 'detalle_pedidos', r.rule_name, 'fail', CAST(r.v AS BIGINT)
FROM (SELECT
        count(*) FILTER (WHERE order_item_id IS NULL) AS order_item_id_not_null,
        count(*) FILTER (WHERE order_id IS NULL) AS order_id_not_null,
        count(*) FILTER (WHERE product_id IS NULL) AS product_id_not_null
      FROM detalle_pedidos_typed) UNPIVOT (v FOR rule_name IN (order_item_id_not_null, order_id_not_null, product_id_not_null)) r
UNION ALL
SELECT 'dim_producto', r.rule_name, 'drop', CAST(r.v AS BIGINT)
FROM (SELECT
        count(*) FILTER (WHERE NOT coalesce(precio_unitario > 0, false)) AS precio_unitario_positive,
        count(*) FILTER (WHERE NOT coalesce(stock_actual >= 0, false)) AS stock_actual_non_negative
      FROM productos_kept) UNPIVOT (v FOR rule_name IN (precio_unitario_positive, stock_actual_non_negative)) r
UNION ALL
SELECT 'fact_ventas', r.rule_name, 'drop', CAST(r.v AS BIGINT)
FROM (SELECT
        count(*) FILTER (WHERE NOT coalesce(cantidad > 0, false)) AS cantidad_positive,
        count(*) FILTER (WHERE NOT coalesce(precio_unitario > 0, false)) AS precio_unitario_positive,
        count(*) FILTER (WHERE NOT coalesce(descuento BETWEEN 0 AND 1, false)) AS valid_descuento,
        count(*) FILTER (WHERE NOT coalesce(total_pedido >= 0, false)) AS total_pedido_non_negative,
        count(*) FILTER (WHERE customer_key IS NULL) AS valid_customer_id,
        count(*) FILTER (WHERE product_key IS NULL) AS valid_product_id
      FROM fact_candidates) UNPIVOT (v FOR rule_name IN (cantidad_positive, precio_unitario_positive, valid_descuento, total_pedido_non_negative, valid_customer_id, valid_product_id)) r
