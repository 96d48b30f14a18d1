SELECT feed, landing_file, CAST(count(_rescued_data) AS BIGINT) AS rescued_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM (SELECT 'clientes' AS feed, landing_file, _rescued_data FROM clientes_raw
      UNION ALL SELECT 'productos', landing_file, _rescued_data FROM productos_raw
      UNION ALL SELECT 'pedidos', landing_file, _rescued_data FROM pedidos_raw
      UNION ALL SELECT 'detalle_pedidos', landing_file, _rescued_data FROM detalle_pedidos_raw)
GROUP BY feed, landing_file HAVING count(_rescued_data) > 0
