SELECT * EXCLUDE (cal_dia_semana, cal_nombre_dia) FROM sales_star
