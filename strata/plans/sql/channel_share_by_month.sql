SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, canal_venta,
       CAST(count(*) AS BIGINT) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', fecha) AS DATE)) AS share
FROM sales_star GROUP BY 1, 2
