, top_products AS (
  SELECT product_key AS pid, CAST(sum(cantidad) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS lines
  FROM fact_ventas GROUP BY product_key ORDER BY units DESC, pid LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY tp.units DESC, tp.pid) AS INTEGER) AS rank,
       tp.pid AS product_id, dp.nombre_producto, tp.units, tp.lines
FROM top_products tp LEFT JOIN dim_producto dp ON tp.pid = dp.product_id
