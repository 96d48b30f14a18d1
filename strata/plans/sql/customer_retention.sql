, months AS (SELECT DISTINCT customer_key, date_trunc('month', fecha_pedido)::DATE AS month FROM fact_ventas),
firsts AS (SELECT customer_key, min(month) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY 1)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS customers, count(*) / any_value(n) AS retention
FROM months JOIN firsts USING (customer_key) JOIN sizes USING (cohort)
GROUP BY 1, 2
