"""Sales reports over the star schema.

The sales semantic dataset (:func:`sales_model`) is the fact with
``customer_key``, ``product_key`` and ``date_key`` exposed as ``customer_id``,
``product_id`` and ``date_id``, widened on demand with customer (ciudad, pais,
segmento), calendar (fecha, anio, trimestre, ...) and product (categoria,
subcategoria, proveedor, stock_actual) attributes. Dimension joins are left
joins, so a line whose dimension row is missing reports under NULL.

Measures follow the dashboard definitions: ``count`` counts fact lines (not
orders); ``SUM_TOTAL`` sums ``total_pedido`` over lines, so an order total is
counted once per line of the order (see :func:`order_level_sales_total` for
the corrected figure); ``SUM_QTY`` sums ``cantidad``.

Every report function takes ``(spark, folder)`` where ``folder`` holds the
bronze tables, and recomputes silver and gold from them in one plan.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.convert import month_start
from strata.operators.measures import (
    Dimension,
    StarModel,
    count_measure,
    share_of_total,
    sum_measure,
    top_k,
)
from strata.plans.retail import Bronze, Gold, Silver, fact_sales, gold_from_folder, silver

COUNT = count_measure("count")
SUM_TOTAL = sum_measure("SUM_TOTAL", "total_pedido", "decimal(20,2)")
SUM_QTY = sum_measure("SUM_QTY", "cantidad", "bigint")

SALES_STAR_COLUMNS = [
    "order_item_id", "order_id", "customer_id", "product_id", "fecha_pedido", "date_id",
    "canal_venta", "estado_pedido", "total_pedido", "cantidad", "precio_unitario", "descuento",
    "ciudad", "pais", "segmento", "fecha", "anio", "trimestre", "categoria", "subcategoria",
    "proveedor", "stock_actual",
]


def sales_model(g: Gold) -> StarModel:
    """The sales semantic dataset over a gold star."""
    fact = (g.fact_ventas.withColumnRenamed("customer_key", "customer_id")
            .withColumnRenamed("product_key", "product_id")
            .withColumnRenamed("date_key", "date_id"))
    return StarModel(fact, [
        Dimension("customer", g.dim_cliente, "customer_id", "customer_id",
                  {"ciudad": "ciudad", "pais": "pais", "segmento": "segmento"}),
        Dimension("calendar", g.dim_fecha, "date_id", "date_id",
                  {"fecha": "fecha", "anio": "anio", "trimestre": "trimestre",
                   "dia_semana": "dia_semana", "nombre_dia": "nombre_dia"}, bounded=True),
        Dimension("product", g.dim_producto, "product_id", "product_id",
                  {"categoria": "categoria", "subcategoria": "subcategoria",
                   "proveedor": "proveedor", "stock_actual": "stock_actual"}),
    ])


def _model(spark: SparkSession, folder: str) -> StarModel:
    return sales_model(gold_from_folder(spark, folder))


# Month of the calendar's date: NULL when the order date has no calendar row.
CALENDAR_MONTH = ("mes", "trunc(fecha, 'MM')", ["fecha"])


# ------------------------------------------------------- dashboard reports

def lines_by_channel_report(m: StarModel) -> DataFrame:
    return share_of_total(m.summarize(["canal_venta"], [COUNT]), "count")


def status_mix_by_channel_report(m: StarModel) -> DataFrame:
    out = m.summarize(["canal_venta", "estado_pedido"], [SUM_TOTAL])
    return share_of_total(out, "SUM_TOTAL", ["canal_venta"])


def monthly_sales_by_segment_report(m: StarModel) -> DataFrame:
    return m.summarize([CALENDAR_MONTH, "segmento"], [SUM_TOTAL])


def lines_by_category_report(m: StarModel) -> DataFrame:
    out = m.summarize(["categoria", "subcategoria"], [COUNT])
    return out.orderBy(F.col("categoria").asc_nulls_first(),
                       F.col("subcategoria").asc_nulls_first())


def units_sold_report(m: StarModel) -> DataFrame:
    return m.summarize([], [SUM_QTY])


def sales_count_report(m: StarModel) -> DataFrame:
    return m.summarize([], [COUNT])


def sales_total_report(m: StarModel) -> DataFrame:
    return m.summarize([], [SUM_TOTAL])


DASHBOARD = {
    "lines_by_channel": lines_by_channel_report,
    "status_mix_by_channel": status_mix_by_channel_report,
    "monthly_sales_by_segment": monthly_sales_by_segment_report,
    "lines_by_category": lines_by_category_report,
    "units_sold": units_sold_report,
    "sales_count": sales_count_report,
    "sales_total": sales_total_report,
}


def lines_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Pie: sales lines per channel and each channel's share of all lines."""
    return lines_by_channel_report(_model(spark, folder))


def status_mix_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked bars: SUM_TOTAL per channel and status, as a share of the channel."""
    return status_mix_by_channel_report(_model(spark, folder))


def monthly_sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Bars: SUM_TOTAL per calendar month and current customer segment."""
    return monthly_sales_by_segment_report(_model(spark, folder))


def lines_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Bars: sales lines per product category and subcategory, by category."""
    return lines_by_category_report(_model(spark, folder))


def units_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Counter: total units over all sales lines."""
    return units_sold_report(_model(spark, folder))


def sales_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counter: number of sales lines (cancelled orders and repeats count)."""
    return sales_count_report(_model(spark, folder))


def sales_total(spark: SparkSession, folder: str) -> DataFrame:
    """Counter: order totals summed over every line (overstates revenue)."""
    return sales_total_report(_model(spark, folder))


# ------------------------------------------------------- semantic datasets

def sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact line widened with customer, calendar and product attributes."""
    return _model(spark, folder).widened(SALES_STAR_COLUMNS)


def sales_summary_of(m: StarModel, by: list[str]) -> DataFrame:
    """All three sales measures grouped by any dataset columns."""
    return m.summarize(by, [COUNT, SUM_TOTAL, SUM_QTY])


def sales_summary(spark: SparkSession, folder: str, by: list[str] | None = None) -> DataFrame:
    """The sales measures grouped by chosen dimensions (default: pais, categoria)."""
    return sales_summary_of(_model(spark, folder), by if by is not None else ["pais", "categoria"])


def customers_by_segment(spark: SparkSession, folder: str,
                         by: list[str] | None = None) -> DataFrame:
    """Customers in the dimension, grouped by chosen columns (default: segmento)."""
    g = gold_from_folder(spark, folder)
    return g.dim_cliente.groupBy(*(["segmento"] if by is None else by)).agg(F.count(F.lit(1)).alias("count"))


def days_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days per year and quarter (independent of the data)."""
    g = gold_from_folder(spark, folder)
    return g.dim_fecha.groupBy("anio", "trimestre").agg(F.count(F.lit(1)).alias("count"))


def products_by_category(spark: SparkSession, folder: str,
                         by: list[str] | None = None) -> DataFrame:
    """Products in the dimension, grouped by chosen columns (default: categoria)."""
    g = gold_from_folder(spark, folder)
    return g.dim_producto.groupBy(*(["categoria"] if by is None else by)).agg(F.count(F.lit(1)).alias("count"))


def customer_summary(spark: SparkSession, folder: str, by: list[str] | None = None) -> DataFrame:
    """Customers in the dimension, grouped by any of its columns (default: pais,
    segmento); one row if there are none."""
    return customers_by_segment(spark, folder, ["pais", "segmento"] if by is None else by)


def product_summary(spark: SparkSession, folder: str, by: list[str] | None = None) -> DataFrame:
    """Products in the dimension, grouped by any of its columns (default: proveedor,
    categoria); one row if there are none."""
    return products_by_category(spark, folder, ["proveedor", "categoria"] if by is None else by)


def customer_registration_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension customers per registration month, with the Premium count."""
    g = gold_from_folder(spark, folder)
    return (g.dim_cliente.groupBy(month_start("fecha_registro").alias("mes_registro"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("segmento") == "Premium").alias("premium")))


# ---------------------------------------------------------- more reports

def _three_measures(spark: SparkSession, folder: str, by: list) -> DataFrame:
    return _model(spark, folder).summarize(by, [COUNT, SUM_TOTAL, SUM_QTY])


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, SUM_TOTAL and units per customer country."""
    return _three_measures(spark, folder, ["pais"])


def sales_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, SUM_TOTAL and units per supplier (NULL for removed products)."""
    return _three_measures(spark, folder, ["proveedor"])


def quarterly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, SUM_TOTAL and units per calendar year, quarter and category."""
    return _three_measures(spark, folder, ["anio", "trimestre", "categoria"])


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, SUM_TOTAL and units per day of the week of the order date."""
    return _three_measures(spark, folder, ["dia_semana", "nombre_dia"])


def channel_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's share of the month's sales lines."""
    out = _model(spark, folder).summarize([CALENDAR_MONTH, "canal_venta"], [COUNT])
    return share_of_total(out, "count", ["mes"])


def status_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and SUM_TOTAL per current customer segment and order status."""
    return _model(spark, folder).summarize(["segmento", "estado_pedido"], [COUNT, SUM_TOTAL])


def order_level_sales_total(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, the total counting each (order, total) once, and the line-summed total.

    One pre-aggregation by (order_id, total_pedido) gives both: the distinct
    pairs sum to the order-level figure and pair total x line count sums to
    the line-level one."""
    fact = gold_from_folder(spark, folder).fact_ventas
    pairs = fact.groupBy("order_id", "total_pedido").agg(F.count(F.lit(1)).alias("n"))
    return pairs.agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_pedido").cast("decimal(20,2)").alias("order_total"),
        F.sum(F.col("total_pedido") * F.col("n")).cast("decimal(20,2)").alias("line_total"))


def sales_value_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and their value after discount per year and month and per category and
    subcategory, with subtotals for every pair of levels.

    Redelivered lines count once. The fact is summed at the finest level first, so
    the subtotals are formed from a few rows."""
    g = gold_from_folder(spark, folder)
    value = (F.col("cantidad") * F.col("precio_unitario") * (1 - F.col("descuento"))).cast("decimal(38,4)")
    fact = g.fact_ventas.distinct().withColumn("value", value).withColumn(
        "cancelled_value", F.when(F.col("estado_pedido") == "cancelado", F.col("value")).otherwise(0))
    sums = [sum_measure(n, n, "decimal(38,4)") for n in ("value", "cancelled_value")]
    finest = sales_model(replace(g, fact_ventas=fact)).summarize(
        ["anio", ("mes", "month(fecha)", ["fecha"]), "categoria", "subcategoria"], [count_measure("lines"), *sums])
    times, products = ["anio", "mes"], ["categoria", "subcategoria"]
    levels = [[F.col(c) for c in times[:t] + products[:p]] for t in range(3) for p in range(3)]

    def level(names: list[str], columns: list[str]) -> Column:
        return (F.when(F.grouping(columns[1]) == 0, F.lit(names[2]))
                .when(F.grouping(columns[0]) == 0, F.lit(names[1])).otherwise(F.lit(names[0])))
    return finest.groupingSets(levels, *times, *products).agg(
        level(["total", "year", "month"], times).alias("time_level"),
        level(["total", "category", "subcategory"], products).alias("product_level"),
        F.sum("lines").alias("lines"), *[m.merge(F.col(m.name)).alias(m.name) for m in sums]).select(
        "time_level", "product_level", *times, *products, "lines", "value", "cancelled_value")


def top_products_by_units(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k products with the most units sold, with their dimension names."""
    g = gold_from_folder(spark, folder)
    per = g.fact_ventas.groupBy(F.col("product_key").alias("product_id")).agg(
        F.sum("cantidad").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"))
    top = top_k(per, k, [F.col("units").desc_nulls_last(), F.col("product_id").asc()])
    names = g.dim_producto.select("product_id", "nombre_producto")
    return (top.join(names, "product_id", "left")
            .select(F.col("rank").cast("int"), "product_id", "nombre_producto", "units", "lines"))


def top_customers_by_sales(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k customers with the highest SUM_TOTAL, with current city and segment."""
    g = gold_from_folder(spark, folder)
    per = g.fact_ventas.groupBy(F.col("customer_key").alias("customer_id")).agg(
        F.sum("total_pedido").cast("decimal(20,2)").alias("SUM_TOTAL"),
        F.count(F.lit(1)).alias("lines"))
    top = top_k(per, k, [F.col("SUM_TOTAL").desc_nulls_last(), F.col("customer_id").asc()])
    cust = g.dim_cliente.select("customer_id", "ciudad", "segmento")
    return (top.join(cust, "customer_id", "left")
            .select(F.col("rank").cast("int"), "customer_id", "ciudad", "segmento",
                    "SUM_TOTAL", "lines"))


def products_removed_with_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Products with fact lines but no dimension row (price or stock rule)."""
    g = gold_from_folder(spark, folder)
    per = g.fact_ventas.groupBy(F.col("product_key").alias("product_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("cantidad").cast("bigint").alias("units"))
    return per.join(g.dim_producto.select("product_id"), "product_id", "left_anti")


def orders_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose order date has no calendar row, per order date."""
    g = gold_from_folder(spark, folder)
    per = g.fact_ventas.groupBy("fecha_pedido", "date_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_pedido").cast("decimal(20,2)").alias("SUM_TOTAL"))
    days = F.broadcast(g.dim_fecha.select(F.col("date_id").alias("date_key")))
    out = per.join(days, "date_key", "left_anti")
    return out.groupBy("fecha_pedido").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("SUM_TOTAL").cast("decimal(20,2)").alias("SUM_TOTAL"))


def sales_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, SUM_TOTAL and units per payment method of the order.

    The method is a column that only later order files carry; silver keeps
    its fixed columns, so the method rides along from bronze as an extra
    column of the order rows and is NULL for orders from older files."""
    b = Bronze.read(spark, folder)
    s = Silver.from_bronze(b)
    orders = b.pedidos
    if "metodo_pago" not in orders.columns:
        orders = orders.withColumn("metodo_pago", F.lit(None).cast("string"))
    orders = silver("pedidos", orders, ["metodo_pago"])
    fact = fact_sales(s.detalle_pedidos, orders, s.clientes, s.productos,
                      order_keep=["metodo_pago"])
    return fact.groupBy("metodo_pago").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("total_pedido").cast("decimal(20,2)").alias("SUM_TOTAL"),
        F.sum("cantidad").cast("bigint").alias("SUM_QTY"))


# ------------------------------------------------------ approximate reports

def approx_distinct_buyers_by_month(spark: SparkSession, folder: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per order month, estimated with HyperLogLog++.

    Sketches merge on every map task, so the cost stays one pass with a tiny
    shuffle however many customers there are; ``rsd`` is the relative
    standard deviation of the estimate."""
    fact = gold_from_folder(spark, folder).fact_ventas
    return fact.groupBy(month_start("fecha_pedido").alias("mes")).agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("buyers_estimate"),
        F.count(F.lit(1)).alias("lines"))


def approx_order_total_quantiles(spark: SparkSession, folder: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order totals per channel.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most 1/``accuracy`` of the group's row count."""
    orders = Silver.from_bronze(Bronze.read(spark, folder)).pedidos
    valid = orders.where(F.col("total_pedido").isNotNull())
    q = F.percentile_approx("total_pedido", [0.5, 0.9, 0.99], accuracy)
    out = valid.groupBy("canal_venta").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select("canal_venta", "orders",
                      *[F.col("q")[i].cast("decimal(10,2)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sales lines, with their line counts.

    Counting per product is a partial aggregation (one row per product per
    task before the shuffle), so a product on a third of the lines costs no
    more than any other; the counts are exact."""
    fact = gold_from_folder(spark, folder).fact_ventas
    per = fact.groupBy(F.col("product_key").alias("product_id")).agg(
        F.count(F.lit(1)).alias("n"))
    shares = share_of_total(per, "n", name="_share")
    return (shares.where(F.col("_share") >= share)
            .select("product_id", F.col("n").cast("double").alias("lines_estimate")))
