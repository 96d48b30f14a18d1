SELECT pais, segmento, count(*) AS count FROM dim_cliente GROUP BY pais, segmento
