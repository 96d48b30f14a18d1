SELECT customer_id, nombre, apellido, email, ciudad, pais, fecha_registro, segmento,
       min(fecha_registro) OVER (PARTITION BY customer_id ORDER BY fecha_registro NULLS FIRST
                                 ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS valid_to,
       row_number() OVER (PARTITION BY customer_id ORDER BY fecha_registro DESC NULLS LAST) = 1 AS is_current
FROM (SELECT *, row_number() OVER (
        PARTITION BY customer_id, fecha_registro
        ORDER BY nombre DESC NULLS LAST, apellido DESC NULLS LAST, email DESC NULLS LAST,
                 ciudad DESC NULLS LAST, pais DESC NULLS LAST, segmento DESC NULLS LAST) AS rn
      FROM clientes)
WHERE rn = 1
