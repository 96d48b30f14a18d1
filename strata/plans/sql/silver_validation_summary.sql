SELECT 'clientes' AS table_name,
       CAST((SELECT count(*) FROM clientes_raw) AS BIGINT) AS input_rows,
       CAST(0 AS BIGINT) AS rescued_rows,
       CAST((SELECT count(*) FROM clientes_raw) - (SELECT count(*) FROM clientes) AS BIGINT) AS dropped_rows,
       CAST((SELECT count(*) FROM clientes) AS BIGINT) AS kept_rows
UNION ALL
SELECT 'productos', (SELECT count(*) FROM productos_raw),
       (SELECT count(*) FROM productos_raw WHERE _rescued_data IS NOT NULL), 0,
       (SELECT count(*) FROM productos_typed)
UNION ALL
SELECT 'pedidos', (SELECT count(*) FROM pedidos_raw),
       (SELECT count(*) FROM pedidos_raw WHERE _rescued_data IS NOT NULL),
       (SELECT count(*) FROM pedidos_typed WHERE NOT (coalesce(estado_pedido IN ('completado', 'en_proceso', 'cancelado'), false) AND fecha_pedido IS NOT NULL)),
       (SELECT count(*) FROM pedidos_typed WHERE coalesce(estado_pedido IN ('completado', 'en_proceso', 'cancelado'), false) AND fecha_pedido IS NOT NULL)
UNION ALL
SELECT 'detalle_pedidos', (SELECT count(*) FROM detalle_pedidos_raw),
       (SELECT count(*) FROM detalle_pedidos_raw WHERE _rescued_data IS NOT NULL), 0,
       (SELECT count(*) FROM detalle_pedidos_typed)
