SELECT c.customer_id, CAST(count(*) AS BIGINT) AS versions,
       list_sort(list_distinct(list(c.segmento))) AS segments,
       any_value(d.segmento) AS current_segment
FROM clientes c LEFT JOIN dim_cliente d ON c.customer_id = d.customer_id
GROUP BY c.customer_id HAVING count(DISTINCT c.segmento) > 1
