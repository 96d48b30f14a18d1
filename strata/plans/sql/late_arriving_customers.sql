SELECT f.order_item_id, f.order_id, f.customer_key, f.order_landed_at, c.customer_landed_at
FROM fact_l f
JOIN (SELECT customer_id, min(landed_at) AS customer_landed_at
      FROM clientes_typed
      WHERE customer_id IS NOT NULL
        AND coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z]+\.com'), false)
        AND coalesce(segmento IN ('Retail', 'Premium'), false)
      GROUP BY customer_id) c
  ON f.customer_key = c.customer_id
WHERE f.order_landed_at < c.customer_landed_at
