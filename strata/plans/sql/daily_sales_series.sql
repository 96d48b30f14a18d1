, daily AS (
  SELECT fecha, count(*) AS n, sum(cantidad) AS qty, sum(total_pedido) AS total
  FROM fact_ventas JOIN dim_fecha ON date_key = date_id GROUP BY 1)
SELECT d.fecha, coalesce(s.n, 0) AS count, coalesce(s.qty, 0)::BIGINT AS SUM_QTY,
       coalesce(s.total, 0)::DECIMAL(20,2) AS SUM_TOTAL,
       coalesce((SELECT sum(p.total) FROM daily p WHERE p.fecha BETWEEN d.fecha - 6 AND d.fecha), 0)::DECIMAL(30,2)
         AS SUM_TOTAL_7D
FROM dim_fecha d LEFT JOIN daily s USING (fecha)
WHERE d.fecha BETWEEN (SELECT min(fecha) FROM daily) AND (SELECT max(fecha) FROM daily)
