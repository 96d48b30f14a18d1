SELECT 'dim_producto' AS table_name, r.rule_name,
       CAST((SELECT count(*) FROM productos_kept) AS BIGINT) AS checked_rows,
       CAST(r.v AS BIGINT) AS violations
FROM (SELECT
        count(*) FILTER (WHERE NOT coalesce(precio_unitario > 0, false)) AS precio_unitario_positive,
        count(*) FILTER (WHERE NOT coalesce(stock_actual >= 0, false)) AS stock_actual_non_negative
      FROM productos_kept) UNPIVOT (v FOR rule_name IN (precio_unitario_positive, stock_actual_non_negative)) r
UNION ALL
SELECT 'fact_ventas', r.rule_name, CAST((SELECT count(*) FROM fact_candidates) AS BIGINT),
       CAST(r.v AS BIGINT)
FROM (SELECT
        count(*) FILTER (WHERE NOT coalesce(cantidad > 0, false)) AS cantidad_positive,
        count(*) FILTER (WHERE NOT coalesce(precio_unitario > 0, false)) AS precio_unitario_positive,
        count(*) FILTER (WHERE NOT coalesce(descuento BETWEEN 0 AND 1, false)) AS valid_descuento,
        count(*) FILTER (WHERE NOT coalesce(total_pedido >= 0, false)) AS total_pedido_non_negative,
        count(*) FILTER (WHERE customer_key IS NULL) AS valid_customer_id,
        count(*) FILTER (WHERE product_key IS NULL) AS valid_product_id
      FROM fact_candidates) UNPIVOT (v FOR rule_name IN (cantidad_positive, precio_unitario_positive, valid_descuento, total_pedido_non_negative, valid_customer_id, valid_product_id)) r
