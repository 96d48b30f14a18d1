-- Silver and gold tables of the retail model, stated in plain SQL over the
-- four bronze tables (clientes_raw, productos_raw, pedidos_raw,
-- detalle_pedidos_raw). Used as the common prefix of the per-query statements.
WITH
clientes_typed AS (
  SELECT
    CASE WHEN regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(customer_id, E' \t\n\r\f') AS INTEGER) END AS customer_id,
    trim(nombre, ' ') AS nombre,
    trim(apellido, ' ') AS apellido,
    lower(trim(email, ' ')) AS email,
    trim(ciudad, ' ') AS ciudad,
    trim(pais, ' ') AS pais,
    CASE WHEN regexp_full_match(fecha_registro, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(fecha_registro AS DATE) END AS fecha_registro,
    trim(segmento, ' ') AS segmento,
    customer_id AS raw_id, landing_file, landed_at, _rescued_data
  FROM clientes_raw
),
clientes AS (
  SELECT customer_id, nombre, apellido, email, ciudad, pais, fecha_registro, segmento
  FROM clientes_typed
  WHERE customer_id IS NOT NULL
    AND coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z]+\.com'), false)
    AND coalesce(segmento IN ('Retail', 'Premium'), false)
),
productos_typed AS (
  SELECT
    CASE WHEN regexp_full_match(product_id, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(product_id, E' \t\n\r\f') AS INTEGER) END AS product_id,
    trim(nombre_producto, ' ') AS nombre_producto,
    trim(categoria, ' ') AS categoria,
    trim(subcategoria, ' ') AS subcategoria,
    CASE WHEN regexp_full_match(precio_unitario, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
         THEN TRY_CAST(trim(precio_unitario, E' \t\n\r\f') AS DECIMAL(10,2)) END AS precio_unitario,
    trim(proveedor, ' ') AS proveedor,
    CASE WHEN regexp_full_match(stock_actual, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(stock_actual, E' \t\n\r\f') AS INTEGER) END AS stock_actual
  FROM productos_raw
  WHERE _rescued_data IS NULL
),
productos AS (
  SELECT * FROM productos_typed WHERE product_id IS NOT NULL
),
pedidos_typed AS (
  SELECT
    CASE WHEN regexp_full_match(order_id, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(order_id, E' \t\n\r\f') AS INTEGER) END AS order_id,
    CASE WHEN regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(customer_id, E' \t\n\r\f') AS INTEGER) END AS customer_id,
    CASE WHEN regexp_full_match(fecha_pedido, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(fecha_pedido AS DATE) END AS fecha_pedido,
    trim(canal_venta, ' ') AS canal_venta,
    trim(estado_pedido, ' ') AS estado_pedido,
    CASE WHEN regexp_full_match(total_pedido, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
         THEN TRY_CAST(trim(total_pedido, E' \t\n\r\f') AS DECIMAL(10,2)) END AS total_pedido,
    order_id AS raw_id, metodo_pago, landing_file, landed_at
  FROM pedidos_raw
  WHERE _rescued_data IS NULL
),
pedidos_l AS (
  SELECT * FROM pedidos_typed
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    AND coalesce(estado_pedido IN ('completado', 'en_proceso', 'cancelado'), false)
    AND fecha_pedido IS NOT NULL
),
pedidos AS (
  SELECT order_id, customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido
  FROM pedidos_l
),
detalle_pedidos_typed AS (
  SELECT
    CASE WHEN regexp_full_match(order_item_id, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(order_item_id, E' \t\n\r\f') AS INTEGER) END AS order_item_id,
    CASE WHEN regexp_full_match(order_id, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(order_id, E' \t\n\r\f') AS INTEGER) END AS order_id,
    CASE WHEN regexp_full_match(product_id, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(product_id, E' \t\n\r\f') AS INTEGER) END AS product_id,
    CASE WHEN regexp_full_match(cantidad, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(cantidad, E' \t\n\r\f') AS INTEGER) END AS cantidad,
    CASE WHEN regexp_full_match(precio_unitario, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
         THEN TRY_CAST(trim(precio_unitario, E' \t\n\r\f') AS DECIMAL(10,2)) END AS precio_unitario,
    CASE WHEN regexp_full_match(descuento, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
         THEN TRY_CAST(trim(descuento, E' \t\n\r\f') AS DECIMAL(5,2)) END AS descuento,
    landing_file, landed_at
  FROM detalle_pedidos_raw
  WHERE _rescued_data IS NULL
),
detalle_pedidos_l AS (
  SELECT * FROM detalle_pedidos_typed
  WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
),
detalle_pedidos AS (
  SELECT order_item_id, order_id, product_id, cantidad, precio_unitario, descuento
  FROM detalle_pedidos_l
),
dim_cliente AS (
  SELECT customer_id, nombre, apellido, email, ciudad, pais, fecha_registro, segmento
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY fecha_registro DESC NULLS LAST, nombre DESC NULLS LAST, apellido DESC NULLS LAST,
               email DESC NULLS LAST, ciudad DESC NULLS LAST, pais DESC NULLS LAST,
               segmento DESC NULLS LAST) AS rn
    FROM clientes)
  WHERE rn = 1
),
productos_kept AS (
  SELECT product_id, nombre_producto, categoria, subcategoria, precio_unitario, proveedor,
         stock_actual
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id
      ORDER BY nombre_producto DESC NULLS LAST, categoria DESC NULLS LAST,
               subcategoria DESC NULLS LAST, precio_unitario DESC NULLS LAST,
               proveedor DESC NULLS LAST, stock_actual DESC NULLS LAST) AS rn
    FROM productos)
  WHERE rn = 1
),
dim_producto AS (
  SELECT * FROM productos_kept
  WHERE coalesce(precio_unitario > 0, false) AND coalesce(stock_actual >= 0, false)
),
dim_fecha AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
         d AS fecha,
         CAST(year(d) AS INTEGER) AS anio,
         CAST(quarter(d) AS INTEGER) AS trimestre,
         CAST(month(d) AS INTEGER) AS mes,
         CAST(day(d) AS INTEGER) AS dia,
         CAST(weekofyear(d) AS INTEGER) AS semana,
         dayname(d) AS nombre_dia,
         CAST(dayofweek(d) + 1 AS INTEGER) AS dia_semana,
         CAST(dayofyear(d) AS INTEGER) AS dia_anio
  FROM (SELECT CAST(unnest(generate_series(DATE '2000-01-01',
                                           greatest(DATE '2050-12-31', current_date),
                                           INTERVAL 1 DAY)) AS DATE) AS d)
),
fact_candidates AS (
  SELECT l.order_item_id, l.order_id, ck.customer_id AS customer_key,
         pk.product_id AS product_key, o.fecha_pedido,
         CAST(year(o.fecha_pedido) * 10000 + month(o.fecha_pedido) * 100
              + day(o.fecha_pedido) AS INTEGER) AS date_key,
         o.canal_venta, o.estado_pedido, o.total_pedido, l.cantidad, l.precio_unitario,
         l.descuento,
         l.landing_file AS line_landing_file, l.landed_at AS line_landed_at,
         o.landing_file AS order_landing_file, o.landed_at AS order_landed_at,
         o.metodo_pago
  FROM detalle_pedidos_l l
  JOIN pedidos_l o ON l.order_id = o.order_id
  LEFT JOIN (SELECT DISTINCT customer_id FROM clientes) ck ON o.customer_id = ck.customer_id
  LEFT JOIN (SELECT DISTINCT product_id FROM productos) pk ON l.product_id = pk.product_id
),
fact_l AS (
  SELECT * FROM fact_candidates
  WHERE coalesce(cantidad > 0, false) AND coalesce(precio_unitario > 0, false)
    AND coalesce(descuento BETWEEN 0 AND 1, false) AND coalesce(total_pedido >= 0, false)
    AND customer_key IS NOT NULL AND product_key IS NOT NULL
),
fact_ventas AS (
  SELECT order_item_id, order_id, customer_key, product_key, fecha_pedido, date_key,
         canal_venta, estado_pedido, total_pedido, cantidad, precio_unitario, descuento
  FROM fact_l
),
sales_star AS (
  SELECT f.order_item_id, f.order_id, f.customer_key AS customer_id,
         f.product_key AS product_id, f.fecha_pedido, f.date_key AS date_id, f.canal_venta,
         f.estado_pedido, f.total_pedido, f.cantidad, f.precio_unitario, f.descuento,
         c.ciudad, c.pais, c.segmento, d.fecha, d.anio, d.trimestre, p.categoria,
         p.subcategoria, p.proveedor, p.stock_actual,
         d.dia_semana AS cal_dia_semana, d.nombre_dia AS cal_nombre_dia
  FROM fact_ventas f
  LEFT JOIN dim_cliente c ON f.customer_key = c.customer_id
  LEFT JOIN dim_fecha d ON f.date_key = d.date_id
  LEFT JOIN dim_producto p ON f.product_key = p.product_id
)
