SELECT feed, column_name, min(landed_at) AS first_landed_at, CAST(count(*) AS BIGINT) AS files
FROM (
  SELECT feed, landing_file, column_name, min(landed_at) AS landed_at
  FROM (
    SELECT 'clientes' AS feed, landing_file, landed_at, column_name
    FROM (SELECT * EXCLUDE (_rescued_data) FROM clientes_raw)
    UNPIVOT (v FOR column_name IN (customer_id, nombre, apellido, email, ciudad, pais, fecha_registro, segmento, telefono))
    UNION ALL
    SELECT 'productos', landing_file, landed_at, column_name
    FROM (SELECT * EXCLUDE (_rescued_data) FROM productos_raw)
    UNPIVOT (v FOR column_name IN (product_id, nombre_producto, categoria, subcategoria, precio_unitario, proveedor, stock_actual))
    UNION ALL
    SELECT 'pedidos', landing_file, landed_at, column_name
    FROM (SELECT * EXCLUDE (_rescued_data) FROM pedidos_raw)
    UNPIVOT (v FOR column_name IN (order_id, customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido, metodo_pago))
    UNION ALL
    SELECT 'detalle_pedidos', landing_file, landed_at, column_name
    FROM (SELECT * EXCLUDE (_rescued_data) FROM detalle_pedidos_raw)
    UNPIVOT (v FOR column_name IN (order_item_id, order_id, product_id, cantidad, precio_unitario, descuento))
  )
  GROUP BY feed, landing_file, column_name
)
GROUP BY feed, column_name
