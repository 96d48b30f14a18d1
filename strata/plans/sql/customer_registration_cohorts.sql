SELECT CAST(date_trunc('month', fecha_registro) AS DATE) AS mes_registro,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE segmento = 'Premium') AS BIGINT) AS premium
FROM dim_cliente GROUP BY 1
