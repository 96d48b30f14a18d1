, dates AS (
  SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS as_of FROM (
    SELECT landed_at FROM clientes_raw UNION ALL SELECT landed_at FROM productos_raw
    UNION ALL SELECT landed_at FROM pedidos_raw UNION ALL SELECT landed_at FROM detalle_pedidos_raw)
),
customers AS (
  SELECT customer_id, min(landed_at) AS landed_at FROM clientes_typed
  WHERE (customer_id, email, segmento) IN (SELECT (customer_id, email, segmento) FROM clientes)
  GROUP BY customer_id
),
products AS (
  SELECT TRY_CAST(trim(product_id, E' \t\n\r\f') AS INTEGER) AS product_id, min(landed_at) AS landed_at
  FROM productos_raw WHERE _rescued_data IS NULL GROUP BY 1
),
known AS (
  SELECT d.as_of, CAST(date_trunc('month', f.fecha_pedido) AS DATE) AS month, count(*) AS n, sum(f.total_pedido) AS total
  FROM dates d
  JOIN fact_l f ON greatest(f.line_landed_at, f.order_landed_at) < d.as_of + INTERVAL 1 MONTH
  JOIN customers c ON c.customer_id = f.customer_key AND c.landed_at < d.as_of + INTERVAL 1 MONTH
  JOIN products p ON p.product_id = f.product_key AND p.landed_at < d.as_of + INTERVAL 1 MONTH
  GROUP BY 1, 2
)
SELECT as_of, month, n, total, total - coalesce(lag(total) OVER (PARTITION BY month ORDER BY as_of), 0)
FROM known
