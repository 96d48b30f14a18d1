SELECT CAST(sum(cantidad) AS BIGINT) AS SUM_QTY FROM sales_star
