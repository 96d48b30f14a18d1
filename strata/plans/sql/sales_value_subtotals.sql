, sold AS (
  SELECT anio, CAST(month(fecha) AS INTEGER) AS mes, categoria, subcategoria, estado_pedido,
         CAST(cantidad AS DECIMAL(10,0)) * precio_unitario * (1 - descuento) AS value
  FROM (SELECT DISTINCT * FROM sales_star)
)
SELECT CASE WHEN grouping(mes) = 0 THEN 'month' WHEN grouping(anio) = 0 THEN 'year' ELSE 'total' END,
       CASE WHEN grouping(subcategoria) = 0 THEN 'subcategory' WHEN grouping(categoria) = 0 THEN 'category'
            ELSE 'total' END,
       anio, mes, categoria, subcategoria, count(*), sum(value),
       coalesce(sum(value) FILTER (estado_pedido = 'cancelado'), 0)
FROM sold
GROUP BY ROLLUP (anio, mes), ROLLUP (categoria, subcategoria)
