SELECT order_item_id, order_id, product_id,
       regexp_extract(landing_file, '[^/]*$') AS source_file
FROM detalle_pedidos_l
WHERE order_id NOT IN (SELECT order_id FROM pedidos)
