SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, segmento,
       CAST(sum(total_pedido) AS DECIMAL(20,2)) AS SUM_TOTAL
FROM sales_star GROUP BY 1, 2
