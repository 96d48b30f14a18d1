, top_customers AS (
  SELECT customer_key AS cid, CAST(sum(total_pedido) AS DECIMAL(20,2)) AS SUM_TOTAL,
         CAST(count(*) AS BIGINT) AS lines
  FROM fact_ventas GROUP BY customer_key ORDER BY SUM_TOTAL DESC, cid LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY tc.SUM_TOTAL DESC, tc.cid) AS INTEGER) AS rank,
       tc.cid AS customer_id, dc.ciudad, dc.segmento, tc.SUM_TOTAL, tc.lines
FROM top_customers tc LEFT JOIN dim_cliente dc ON tc.cid = dc.customer_id
