SELECT CAST(count(*) AS BIGINT) AS count FROM sales_star
