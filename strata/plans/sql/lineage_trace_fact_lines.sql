SELECT order_item_id, order_id,
       regexp_extract(line_landing_file, '[^/]*$') AS line_file,
       regexp_extract(order_landing_file, '[^/]*$') AS order_file
FROM fact_l
