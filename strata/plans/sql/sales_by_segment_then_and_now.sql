SELECT (SELECT arg_max(c.segmento, coalesce(c.fecha_registro, DATE '0001-01-01'))
        FROM (SELECT customer_id, fecha_registro, max_by(segmento, (nombre IS NOT NULL, nombre,
                       apellido IS NOT NULL, apellido, email, ciudad IS NOT NULL, ciudad,
                       pais IS NOT NULL, pais, segmento)) AS segmento
              FROM clientes GROUP BY ALL) c
        WHERE c.customer_id = f.customer_key
          AND coalesce(c.fecha_registro <= f.fecha_pedido, true)) AS segment_then,
       d.segmento AS segment_now, count(*) AS count,
       CAST(sum(f.total_pedido) AS DECIMAL(20,2)) AS SUM_TOTAL
FROM fact_ventas f LEFT JOIN dim_cliente d ON f.customer_key = d.customer_id
GROUP BY 1, 2
