SELECT CAST(sum(total_pedido) AS DECIMAL(20,2)) AS SUM_TOTAL FROM sales_star
