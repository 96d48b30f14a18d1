SELECT segmento, CAST(count(*) AS BIGINT) AS count FROM dim_cliente GROUP BY segmento
