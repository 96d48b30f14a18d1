SELECT categoria, CAST(count(*) AS BIGINT) AS count FROM dim_producto GROUP BY categoria
