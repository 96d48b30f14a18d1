SELECT feed, regexp_extract(landing_file, '[^/]*$') AS source_file, CAST(count(*) AS BIGINT) AS rows,
       min(landed_at) AS landed_at
FROM (SELECT 'clientes' AS feed, landing_file, landed_at FROM clientes_raw
      UNION ALL SELECT 'productos', landing_file, landed_at FROM productos_raw
      UNION ALL SELECT 'pedidos', landing_file, landed_at FROM pedidos_raw
      UNION ALL SELECT 'detalle_pedidos', landing_file, landed_at FROM detalle_pedidos_raw)
GROUP BY feed, landing_file
