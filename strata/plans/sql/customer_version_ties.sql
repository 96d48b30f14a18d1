SELECT c.customer_id, t.top_date, CAST(count(*) AS BIGINT) AS tied_rows,
       CAST(count(DISTINCT (c.nombre, c.apellido, c.email, c.ciudad, c.pais, c.fecha_registro, c.segmento)) AS BIGINT) AS distinct_rows
FROM clientes c
JOIN (SELECT customer_id, max(fecha_registro) AS top_date FROM clientes GROUP BY customer_id) t
  ON c.customer_id = t.customer_id AND c.fecha_registro IS NOT DISTINCT FROM t.top_date
GROUP BY c.customer_id, t.top_date HAVING count(*) >= 2
