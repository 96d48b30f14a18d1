"""Reports on how customers buy: by the segment they had at the time, together
in one order, again in later months, and day by day.

Every function takes ``(spark, folder)`` with the bronze tables in ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.convert import month_start
from strata.operators.history import as_of_join
from strata.plans.retail import Bronze, Gold, Silver, customer_history, gold_from_folder
from strata.session import new_workspace

# Products in fewer than one order in a thousand say little about each other.
MIN_SUPPORT = 0.001


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid version of a customer and the dates between which it held."""
    return customer_history(Silver.from_bronze(Bronze.read(spark, folder)).clientes)


def sales_by_segment_then_and_now(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and SUM_TOTAL by the segment the customer had on the order date and
    by today's, which all other reports use.

    Both joins are on the customer, so the fact is shuffled once for the two."""
    s = Silver.from_bronze(Bronze.read(spark, folder))
    gold, history = Gold.from_silver(spark, s), customer_history(s.clientes)
    sales = gold.fact_ventas.select("customer_key", "fecha_pedido", "total_pedido")
    then = as_of_join(sales, "customer_key", "fecha_pedido", history, "customer_id", "fecha_registro",
                      {"segment_then": "segmento"})
    now = history.where("is_current").select(F.col("customer_id").alias("customer_key"),
                                             F.col("segmento").alias("segment_now"))
    return then.join(now, "customer_key", "left").groupBy("segment_then", "segment_now").agg(
        F.count(F.lit(1)).alias("count"), F.sum("total_pedido").cast("decimal(20,2)").alias("SUM_TOTAL"))


# ------------------------------------------------------------------- baskets

def frequent_pairs(baskets: DataFrame, basket: str, item: str, min_support: float) -> DataFrame:
    """Pairs of items that at least ``min_support`` of all baskets hold together:
    item_a < item_b, baskets, support, confidence (of b given a) and lift.

    ``baskets`` has one row per basket and item and is read several times, so
    store it first. Both items of a frequent pair are frequent themselves. Rarer
    ones are dropped before any pair is formed, which leaves at most
    (average basket size / ``min_support``) items, so even a basket of everything
    yields a bounded number of pairs."""
    n = max(1, baskets.select(basket).distinct().count())
    singles = baskets.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") / n >= min_support)
    kept = (baskets.join(singles.select(item), item, "left_semi")
            .groupBy(basket).agg(F.collect_list(item).alias("_items")).where(F.size("_items") > 1))
    first = kept.select(F.explode("_items").alias("item_a"), "_items")
    pairs = first.select("item_a", F.explode(F.filter("_items", lambda x: x > F.col("item_a"))).alias("item_b"))
    together = (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
                .where(F.col("baskets") / n >= min_support))
    a, b = (singles.select(F.col(item).alias(f"item_{x}"), F.col("_n").alias(f"_{x}")) for x in "ab")
    return together.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "baskets", (F.col("baskets") / n).alias("support"),
        (F.col("baskets") / F.col("_a")).alias("confidence"),
        (F.col("baskets") * n / (F.col("_a") * F.col("_b"))).alias("lift"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products often found in the same order, and how much more often
    than chance would have it."""
    path = new_workspace(spark, "baskets")
    fact = gold_from_folder(spark, folder).fact_ventas
    fact.select("order_id", "product_key").distinct().write.parquet(path)
    pairs = frequent_pairs(spark.read.parquet(path), "order_id", "product_key", MIN_SUPPORT)
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                        F.col("baskets").alias("orders"), "support", "confidence", "lift")


# -------------------------------------------------------------------- cohorts

def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-purchase month who buy again so many months later.

    A customer is reduced to the set of their months on every map task, however
    many lines they have."""
    fact = gold_from_folder(spark, folder).fact_ventas
    months = fact.groupBy("customer_key").agg(F.collect_set(month_start("fecha_pedido")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.groupBy("cohort", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("retention", F.col("customers") / size)


# --------------------------------------------------------------------- series

def daily_sales_series(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Sales of every calendar day from the first to the last with any, and the
    total of that day and the six before it.

    Sales are summed per day first, so what the calendar is joined with and the
    running total has to sort is never more than the calendar's days."""
    gold = gold_from_folder(spark, folder)
    calendar = gold.dim_fecha.select("fecha", F.col("date_id").alias("date_key"))
    per_day = gold.fact_ventas.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("count"), F.sum("cantidad").cast("bigint").alias("SUM_QTY"),
        F.sum("total_pedido").cast("decimal(20,2)").alias("SUM_TOTAL"))
    every_day = Window.orderBy(F.unix_date("fecha"))
    sales = calendar.join(per_day, "date_key", "left")
    begun = F.max("count").over(every_day.rowsBetween(Window.unboundedPreceding, 0)).isNotNull()
    to_come = F.max("count").over(every_day.rowsBetween(0, Window.unboundedFollowing)).isNotNull()
    recent = F.sum("SUM_TOTAL").over(every_day.rangeBetween(1 - days, 0)).cast("decimal(30,2)")
    return (sales.select("fecha", "count", "SUM_QTY", "SUM_TOTAL", recent.alias(f"SUM_TOTAL_{days}D"),
                         (begun & to_come).alias("_within"))
            .where("_within").drop("_within")
            .na.fill(0, ["count", "SUM_QTY", "SUM_TOTAL", f"SUM_TOTAL_{days}D"]))
