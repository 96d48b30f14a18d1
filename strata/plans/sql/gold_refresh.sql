SELECT 'dim_cliente' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_cliente
UNION ALL SELECT 'dim_producto', CAST(count(*) AS BIGINT) FROM dim_producto
UNION ALL SELECT 'dim_fecha', CAST(count(*) AS BIGINT) FROM dim_fecha
UNION ALL SELECT 'fact_ventas', CAST(count(*) AS BIGINT) FROM fact_ventas
