SELECT * FROM dim_fecha
