, quarantined AS (
  SELECT 'productos' AS table_name, landing_file, 'rescued' AS reason
  FROM productos_raw WHERE _rescued_data IS NOT NULL
  UNION ALL SELECT 'pedidos', landing_file, 'rescued' FROM pedidos_raw WHERE _rescued_data IS NOT NULL
  UNION ALL SELECT 'detalle_pedidos', landing_file, 'rescued' FROM detalle_pedidos_raw WHERE _rescued_data IS NOT NULL
  UNION ALL SELECT 'clientes', landing_file, 'customer_id_not_null' FROM clientes_typed WHERE customer_id IS NULL
  UNION ALL SELECT 'clientes', landing_file, 'pattern_email' FROM clientes_typed
    WHERE NOT coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z]+\.com'), false)
  UNION ALL SELECT 'clientes', landing_file, 'category_segmento' FROM clientes_typed
    WHERE NOT coalesce(segmento IN ('Retail', 'Premium'), false)
  UNION ALL SELECT 'pedidos', landing_file, 'valid_estado_pedido' FROM pedidos_typed
    WHERE NOT coalesce(estado_pedido IN ('completado', 'en_proceso', 'cancelado'), false)
  UNION ALL SELECT 'pedidos', landing_file, 'valid_fecha_pedido' FROM pedidos_typed WHERE fecha_pedido IS NULL
)
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT landing_file) AS BIGINT) AS files
FROM quarantined GROUP BY table_name, reason
