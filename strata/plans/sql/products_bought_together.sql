, baskets AS (SELECT DISTINCT order_id, product_key FROM fact_ventas),
singles AS (SELECT product_key, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_key < b.product_key
  GROUP BY 1, 2)
SELECT product_a, product_b, orders, orders / t.n AS support, orders / a.n AS confidence,
       orders * t.n / (a.n * b.n) AS lift
FROM pairs JOIN singles a ON a.product_key = product_a JOIN singles b ON b.product_key = product_b,
     (SELECT count(DISTINCT order_id) AS n FROM baskets) t
WHERE orders * 1000 >= t.n
