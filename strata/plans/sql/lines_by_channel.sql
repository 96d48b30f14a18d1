SELECT canal_venta, CAST(count(*) AS BIGINT) AS count,
       count(*) / sum(count(*)) OVER () AS share
FROM sales_star GROUP BY canal_venta
