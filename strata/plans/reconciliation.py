"""Reports that explain why sales figures are not what one might expect: lines
that never became sales, order totals that don't add up, and months that were
revised after they had been reported.

Every function takes ``(spark, folder)`` with the bronze tables in ``folder``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.convert import month_start, to_int
from strata.operators.quality import broken_rules, enforce
from strata.plans.retail import FACT_RULES, FEEDS, Bronze, Silver, silver

LINE_VALUE_RULES = [r for r in FACT_RULES
                    if r.name in ("cantidad_positive", "precio_unitario_positive", "valid_descuento")]
ORDER_VALUE_RULES = [r for r in FACT_RULES if r.name == "total_pedido_non_negative"]


def line_value() -> Column:
    """What a line's units cost after discount, exact and unrounded."""
    return F.col("cantidad") * F.col("precio_unitario") * (1 - F.col("descuento"))


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's stated total against the value of its lines after discount.

    Redelivered orders and lines count once. Lines that break a rule of the fact
    are counted but add no value; an order without lines has a value of 0."""
    b = Bronze.read(spark, folder)
    orders = silver("pedidos", b.pedidos).select("order_id", "total_pedido").distinct()
    broken = F.size(broken_rules(LINE_VALUE_RULES)) > 0
    per_order = silver("detalle_pedidos", b.detalle_pedidos).distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(broken).alias("invalid_lines"),
        F.sum(F.when(~broken, line_value())).cast("decimal(38,4)").alias("lines_total"))
    total = F.coalesce("lines_total", F.lit(0)).cast("decimal(38,4)")
    return orders.join(per_order, "order_id", "left").select(
        "order_id", "total_pedido", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("invalid_lines", F.lit(0)).alias("invalid_lines"), total.alias("lines_total"),
        (F.col("total_pedido") - total).cast("decimal(38,4)").alias("difference"))


# ------------------------------------------------------------- missing lines

def _delivered(raw: DataFrame, valid: DataFrame, key: str, name: str) -> DataFrame:
    """Every id delivered in ``raw``, and in ``name`` whether a valid row has it."""
    ids = raw.select(to_int(key).alias(key), F.lit(False).alias(name)).unionByName(
        valid.select(key, F.lit(True).alias(name)))
    return ids.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(name).alias(name))


def _absence(valid: str, what: str) -> list[Column]:
    """Reasons given by a column of :func:`_delivered` after a left join."""
    return [F.when(F.col(valid).isNull(), F.lit(f"{what}_unknown")),
            F.when(~F.col(valid), F.lit(f"{what}_rejected"))]


def missing_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered order line that has no row in the sales fact, with all
    reasons, also those that lie with its order, customer or product.

    A line whose order came several times is missing only if no copy of the order
    can be used; the reasons then are those of all copies. Orders are reduced to one
    row each before lines are joined, so every line is looked up once."""
    b = Bronze.read(spark, folder)
    s = Silver.from_bronze(b)
    customers = _delivered(b.clientes, s.clientes, "customer_id", "_customer")
    products = _delivered(b.productos, s.productos, "product_id", "_product")
    reasons = F.array_compact(F.concat(F.array(*_absence("_customer", "customer")),
                                       broken_rules(ORDER_VALUE_RULES)))
    valid_orders = s.pedidos.join(customers, "customer_id", "left").select("order_id", reasons.alias("_why"))
    names = ["customer_unknown", "customer_rejected", *(r.name for r in ORDER_VALUE_RULES)]
    orders = _delivered(b.pedidos, s.pedidos, "order_id", "_order").join(
        valid_orders.groupBy("order_id").agg(
            F.max(F.size("_why") == 0).alias("_usable"),
            F.array_compact(F.array(*[F.when(F.max(F.array_contains("_why", n)), F.lit(n)) for n in names]))
            .alias("_order_reasons")),
        "order_id", "left")

    raw = b.detalle_pedidos.withColumns({"_item_text": F.col("order_item_id"), "_order_text": F.col("order_id")})
    lines = (silver("detalle_pedidos", raw, ["_item_text", "_order_text", "landing_file"])
             .join(products, "product_id", "left").join(orders, "order_id", "left"))
    own = F.concat(F.array_compact(F.array(*_absence("_order", "order"), *_absence("_product", "product"))),
                   broken_rules(LINE_VALUE_RULES))
    usable = F.coalesce("_usable", F.lit(False))
    missing = lines.withColumn("_own", own).where((F.size("_own") > 0) | ~usable)
    every = F.concat("_own", F.coalesce("_order_reasons", F.array().cast("array<string>")))
    rescued = b.detalle_pedidos.where(F.col("_rescued_data").isNotNull()).select(
        "order_item_id", "order_id", "landing_file", F.array(F.lit("rescued")).alias("reasons"))
    return missing.select(
        F.col("_item_text").alias("order_item_id"), F.col("_order_text").alias("order_id"), "landing_file",
        F.sort_array(every).alias("reasons")).unionByName(rescued)


# ---------------------------------------------------------------- revisions

def monthly_sales_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's sales as they stood at the end of each month in which data
    landed, and the change since the month before.

    A fact row appears once its line, its order and a valid row of its customer and
    of its product have landed. Rows are therefore summed by the month in which they
    appeared, once, and these few sums give the figures of all dates."""
    b = Bronze.read(spark, folder)

    def landed(feed: str) -> DataFrame:
        return silver(feed, b.feed(feed), ["landed_at"]).withColumnRenamed("landed_at", f"_{feed}")

    def first_landed(feed: str, key: str, name: str) -> DataFrame:
        return landed(feed).groupBy(key).agg(F.min(f"_{feed}").alias(f"_{feed}")).withColumn(name, F.col(key))
    orders = landed("pedidos").join(first_landed("clientes", "customer_id", "customer_key"), "customer_id")
    lines = landed("detalle_pedidos").join(first_landed("productos", "product_id", "product_key"), "product_id")
    fact = enforce(lines.join(orders, "order_id"), FACT_RULES)
    appeared = month_start(F.greatest(*[F.col(f"_{f}") for f in FEEDS]))
    sums = fact.groupBy(appeared.alias("_appeared"), month_start("fecha_pedido").alias("month")).agg(
        F.count(F.lit(1)).alias("_count"), F.sum("total_pedido").alias("_total"))

    months = None
    for feed in FEEDS:
        some = b.feed(feed).select(month_start("landed_at").alias("as_of")).distinct()
        months = some if months is None else months.unionByName(some)
    dates = months.agg(F.collect_set("as_of").alias("_dates"))  # one row, one entry a month
    later = sums.join(F.broadcast(dates)).select(
        "*", F.explode(F.filter("_dates", lambda d: d >= F.col("_appeared"))).alias("as_of"))
    new = F.when(F.col("_appeared") == F.col("as_of"), F.col("_total")).otherwise(0)
    return later.groupBy("as_of", "month").agg(
        F.sum("_count").alias("count"), F.sum("_total").cast("decimal(20,2)").alias("SUM_TOTAL"),
        F.sum(new).cast("decimal(21,2)").alias("change"))
