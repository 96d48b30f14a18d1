SELECT proveedor, categoria, count(*) AS count FROM dim_producto GROUP BY proveedor, categoria
