SELECT table_name, landing_file, rule_name, CAST(count(*) AS BIGINT) AS violations
FROM (
  SELECT 'clientes' AS table_name, landing_file, 'customer_id_not_null' AS rule_name FROM clientes_typed WHERE customer_id IS NULL
  UNION ALL SELECT 'clientes', landing_file, 'pattern_email' FROM clientes_typed
    WHERE NOT coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z]+\.com'), false)
  UNION ALL SELECT 'clientes', landing_file, 'category_segmento' FROM clientes_typed
    WHERE NOT coalesce(segmento IN ('Retail', 'Premium'), false)
  UNION ALL SELECT 'pedidos', landing_file, 'valid_estado_pedido' FROM pedidos_typed
    WHERE NOT coalesce(estado_pedido IN ('completado', 'en_proceso', 'cancelado'), false)
  UNION ALL SELECT 'pedidos', landing_file, 'valid_fecha_pedido' FROM pedidos_typed WHERE fecha_pedido IS NULL
)
GROUP BY 1, 2, 3
