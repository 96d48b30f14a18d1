SELECT * FROM dim_cliente
