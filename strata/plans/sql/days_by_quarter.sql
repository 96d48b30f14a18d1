SELECT anio, trimestre, CAST(count(*) AS BIGINT) AS count FROM dim_fecha GROUP BY anio, trimestre
