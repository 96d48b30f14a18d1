SELECT 'productos' AS table_name, landing_file, product_id AS record_id, ['rescued'] AS reasons
FROM productos_raw WHERE _rescued_data IS NOT NULL
UNION ALL
SELECT 'pedidos', landing_file, order_id, ['rescued'] FROM pedidos_raw WHERE _rescued_data IS NOT NULL
UNION ALL
SELECT 'detalle_pedidos', landing_file, order_item_id, ['rescued'] FROM detalle_pedidos_raw WHERE _rescued_data IS NOT NULL
UNION ALL
SELECT 'clientes', landing_file, record_id, reasons FROM (
  SELECT landing_file, raw_id AS record_id, list_sort(list_filter([
      CASE WHEN customer_id IS NULL THEN 'customer_id_not_null' END,
      CASE WHEN NOT coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z]+\.com'), false) THEN 'pattern_email' END,
      CASE WHEN NOT coalesce(segmento IN ('Retail', 'Premium'), false) THEN 'category_segmento' END],
      lambda x: x IS NOT NULL)) AS reasons
  FROM clientes_typed)
WHERE len(reasons) > 0
UNION ALL
SELECT 'pedidos', landing_file, record_id, reasons FROM (
  SELECT landing_file, raw_id AS record_id, list_sort(list_filter([
      CASE WHEN NOT coalesce(estado_pedido IN ('completado', 'en_proceso', 'cancelado'), false) THEN 'valid_estado_pedido' END,
      CASE WHEN fecha_pedido IS NULL THEN 'valid_fecha_pedido' END],
      lambda x: x IS NOT NULL)) AS reasons
  FROM pedidos_typed)
WHERE len(reasons) > 0
