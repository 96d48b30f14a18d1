SELECT * FROM detalle_pedidos
