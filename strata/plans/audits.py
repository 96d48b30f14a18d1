"""Audits over the raw, silver and gold layers: rule monitoring, quarantine,
duplicates, late arrivals, lineage and the landing manifest.

All functions take ``(spark, folder)`` where ``folder`` holds the bronze
tables (and, for the landing audits, ``expected_files`` and ``landing_files``).
Each is a handful of aggregations and joins; where a key may be hot, rows are
first pre-aggregated per (key, version) so no group travels whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.convert import base_name
from strata.operators.quality import DROP, broken_rules, violation_counts, violations_long
from strata.plans.retail import (
    CUSTOMER_COLUMNS,
    DROPS_RESCUED,
    FACT_RULES,
    FEED_COLUMNS,
    FEEDS,
    LINEAGE,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_DIM_RULES,
    SILVER_RULES,
    TYPERS,
    Bronze,
    Silver,
    checked_rows,
    dim_customer,
    dim_product,
    fact_candidates,
    fact_sales,
    silver,
)
from strata.operators.dimensional import lookup_key, one_per_key
from strata.session import new_workspace
from strata.sources.storage import publish, read_current


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


# ------------------------------------------------------------ rule monitoring

def rule_counts(bronze: Bronze) -> DataFrame:
    """Violations of all 19 rules, one row per (table, rule), zeros included.

    Each rule sees the converted rows its table checks: silver rules the
    typed bronze rows, dimension rules the kept product copies and fact
    rules the joined lines before filtering. Rows breaking a fail rule are
    counted and then set aside, so the counts are available even when an
    update would stop."""
    parts = [violation_counts(checked_rows(f, bronze.feed(f)), SILVER_RULES[f], f)
             for f in FEEDS]
    s = Silver.from_bronze(bronze, strict=False)
    kept = one_per_key(s.productos.select(*PRODUCT_COLUMNS), ["product_id"])
    parts.append(violation_counts(kept, PRODUCT_DIM_RULES, "dim_producto"))
    cand = fact_candidates(s.detalle_pedidos, s.pedidos, s.clientes, s.productos)
    parts.append(violation_counts(cand, FACT_RULES, "fact_ventas"))
    return _union(parts)


def quality_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per named quality rule across silver and gold tables."""
    return rule_counts(Bronze.read(spark, folder))


def _drop_rules(feed: str):
    return [r for r in SILVER_RULES[feed] if r.action == DROP]


def rule_violations_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Silver drop-rule violations per landed file (customers and orders)."""
    b = Bronze.read(spark, folder)
    parts = []
    for feed in ("clientes", "pedidos"):
        rows = checked_rows(feed, b.feed(feed), ["landing_file"])
        parts.append(violations_long(rows, _drop_rules(feed), feed, ["landing_file"]))
    return (_union(parts).groupBy("table_name", "landing_file", "rule_name")
            .agg(F.count(F.lit(1)).alias("violations")))


def rejected_rows(feed: str, raw: DataFrame, strict: bool = True,
                  keep: list[str] | None = None) -> DataFrame:
    """Raw rows of one feed kept out of silver, with the sorted reasons
    (batch or streaming): rescued rows of products, orders and lines have
    reason ``rescued``; customer and order rows breaking drop rules list the
    rules broken. ``record_id`` is the first feed column as delivered. Without
    ``strict``, rows breaking fail rules are listed too. ``keep`` carries extra
    columns through."""
    first, keep = FEED_COLUMNS[feed][0], keep or []
    parts = []
    if DROPS_RESCUED[feed]:
        parts.append(raw.where(F.col("_rescued_data").isNotNull()).select(
            F.lit(feed).alias("table_name"), "landing_file",
            F.col(first).alias("record_id"), F.array(F.lit("rescued")).alias("reasons"), *keep))
    drops = _drop_rules(feed) if strict else SILVER_RULES[feed]
    if drops:
        rows = checked_rows(feed, raw.withColumn("_record_id", F.col(first)),
                            ["landing_file", "_record_id", *keep])
        parts.append(rows.select(
            F.lit(feed).alias("table_name"), "landing_file",
            F.col("_record_id").alias("record_id"), broken_rules(drops).alias("reasons"), *keep)
            .where(F.size("reasons") > 0))
    return _union(parts)


def quarantine(bronze: Bronze) -> DataFrame:
    """Every raw row kept out of silver, with the sorted reasons."""
    return _union([rejected_rows(feed, bronze.feed(feed)) for feed in FEEDS])


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records that do not reach silver, with the reasons, stored as the
    quarantine table."""
    table = f"{new_workspace(spark, 'quarantine')}/quarantine"
    publish(quarantine(Bronze.read(spark, folder)), table)
    return read_current(spark, table)


def quarantine_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined raw rows per table and reason, with the files they came in
    (a row with several reasons counts once under each)."""
    q = quarantine(Bronze.read(spark, folder))
    per_file = q.select("table_name", "landing_file", F.explode("reasons").alias("reason")) \
        .groupBy("table_name", "reason", "landing_file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("table_name", "reason").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files"))


def validation_summary(bronze: Bronze) -> DataFrame:
    """Per feed: raw rows, rescued rows removed, rows dropped by rules, kept.

    One aggregation pass per feed; input = rescued + dropped + kept."""
    parts = []
    for feed in FEEDS:
        raw = bronze.feed(feed)
        rescued = (F.col("_rescued_data").isNotNull() if DROPS_RESCUED[feed]
                   else F.lit(False)).alias("_r")
        typed = TYPERS[feed](raw.select("*", rescued), ["_r"])
        ok = reduce(lambda a, r: a & r.passes(), _drop_rules(feed), F.lit(True))
        parts.append(typed.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(F.col("_r")).alias("rescued_rows"),
            F.count_if(~F.col("_r") & ~ok).alias("dropped_rows"),
            F.count_if(~F.col("_r") & ok).alias("kept_rows"),
        ).select(F.lit(feed).alias("table_name"), "*"))
    return _union(parts)


def silver_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw rows arrived, were rescued, dropped and kept, per feed."""
    return validation_summary(Bronze.read(spark, folder))


# ----------------------------------------------------------------- duplicates

def duplicate_order_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Orders held by two or more silver rows, with copies, files and whether
    all copies are identical."""
    orders = silver("pedidos", Bronze.read(spark, folder).pedidos, ["landing_file"])
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    per_file = orders.groupBy("order_id", "landing_file").agg(
        F.count(F.lit(1)).alias("n"), F.min(row).alias("lo"), F.max(row).alias("hi"))
    out = per_file.groupBy("order_id").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("files"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return (out.where(F.col("copies") >= 2)
            .select("order_id", "copies", "files",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def duplicate_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Products held by two or more silver rows: copies, distinct versions and
    whether the product is in the dimension."""
    s = silver("productos", Bronze.read(spark, folder).productos)
    versions = s.groupBy(*PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    out = versions.groupBy("product_id").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
    out = out.where(F.col("copies") >= 2)
    dim = dim_product(s).select("product_id")
    out = lookup_key(out, dim, "product_id", "_in")
    return out.select("product_id", "copies", "versions",
                      F.col("_in").isNotNull().alias("in_dimension"))


def customer_version_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose latest registration date is shared by several valid
    rows (a NULL date is the top only when all dates are NULL)."""
    s = silver("clientes", Bronze.read(spark, folder).clientes)
    versions = s.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    top = s.groupBy("customer_id").agg(F.max("fecha_registro").alias("top_date"))
    tied = versions.join(top, "customer_id").where(
        F.col("fecha_registro").eqNullSafe(F.col("top_date")))
    out = tied.groupBy("customer_id", "top_date").agg(
        F.sum("n").cast("bigint").alias("tied_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return out.where(F.col("tied_rows") >= 2)


def customer_segment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose valid versions disagree on segment, with the current one."""
    s = silver("clientes", Bronze.read(spark, folder).clientes)
    per_seg = s.groupBy("customer_id", "segmento").agg(F.count(F.lit(1)).alias("n"))
    out = per_seg.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("versions"),
        F.array_sort(F.collect_list("segmento")).alias("segments"))
    out = out.where(F.size("segments") > 1)
    cur = dim_customer(s).select("customer_id", F.col("segmento").alias("current_segment"))
    return out.join(cur, "customer_id", "left")


# ------------------------------------------------------------ late arrivals

def _silver_with(bronze: Bronze, feed: str, prefix: str) -> DataFrame:
    raw = bronze.feed(feed)
    for c in LINEAGE:
        raw = raw.withColumnRenamed(c, f"{prefix}_{c}")
    return silver(feed, raw, [f"{prefix}_{c}" for c in LINEAGE])


def late_arriving_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines that landed before any valid copy of their order header."""
    b = Bronze.read(spark, folder)
    s = Silver.from_bronze(b)
    lines = _silver_with(b, "detalle_pedidos", "line")
    fact = fact_sales(lines, s.pedidos, s.clientes, s.productos, line_keep=["line_landed_at"])
    first_order = _silver_with(b, "pedidos", "order").groupBy("order_id").agg(F.min("order_landed_at").alias("order_landed_at"))
    out = fact.join(first_order, "order_id").where(
        F.col("line_landed_at") < F.col("order_landed_at"))
    return out.select("order_item_id", "order_id", "line_landed_at", "order_landed_at")


def late_arriving_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines whose order landed before any valid row of its customer."""
    b = Bronze.read(spark, folder)
    s = Silver.from_bronze(b)
    orders = _silver_with(b, "pedidos", "order")
    fact = fact_sales(s.detalle_pedidos, orders, s.clientes, s.productos,
                      order_keep=["order_landed_at"])
    first_customer = _silver_with(b, "clientes", "cust").groupBy(
        F.col("customer_id").alias("customer_key")).agg(
        F.min("cust_landed_at").alias("customer_landed_at"))
    out = fact.join(first_customer, "customer_key").where(
        F.col("order_landed_at") < F.col("customer_landed_at"))
    return out.select("order_item_id", "order_id", "customer_key", "order_landed_at",
                      "customer_landed_at")


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order lines whose order id matches no valid order header."""
    b = Bronze.read(spark, folder)
    lines = silver("detalle_pedidos", b.detalle_pedidos, ["landing_file"])
    orders = silver("pedidos", b.pedidos).select("order_id")
    out = lines.join(orders, "order_id", "left_anti")
    return out.select("order_item_id", "order_id", "product_id",
                      base_name("landing_file").alias("source_file"))


def lineage_trace_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact line with the base names of the files its line and order came in."""
    b = Bronze.read(spark, folder)
    s = Silver.from_bronze(b)
    lines = _silver_with(b, "detalle_pedidos", "line")
    orders = _silver_with(b, "pedidos", "order")
    fact = fact_sales(lines, orders, s.clientes, s.productos,
                      line_keep=["line_landing_file"], order_keep=["order_landing_file"])
    return fact.select("order_item_id", "order_id",
                       base_name("line_landing_file").alias("line_file"),
                       base_name("order_landing_file").alias("order_file"))


# ------------------------------------------------------- bronze and landing

def _feed_columns(raw: DataFrame) -> list[str]:
    """Columns delivered by the feed: lineage, rescue and bookkeeping columns
    (all starting with an underscore, or the lineage pair) are left out."""
    return [c for c in raw.columns if c not in LINEAGE and not c.startswith("_")]


def schema_drift(bronze: Bronze) -> DataFrame:
    """Per feed and column: when a file first carried it, and how many files do.

    A file carries a column when at least one of its rows has a value there."""
    parts = []
    for feed in FEEDS:
        raw = bronze.feed(feed)
        cols = _feed_columns(raw)
        per_file = raw.groupBy("landing_file").agg(
            F.min("landed_at").alias("landed_at"),
            *[(F.count(F.col(c)) > 0).alias(f"_has_{i}") for i, c in enumerate(cols)])
        carried = per_file.select("landing_file", "landed_at", F.explode(F.array(*[
            F.when(F.col(f"_has_{i}"), F.lit(c)) for i, c in enumerate(cols)])).alias("column_name"))
        parts.append(carried.where(F.col("column_name").isNotNull())
                     .groupBy("column_name").agg(
                         F.min("landed_at").alias("first_landed_at"),
                         F.count(F.lit(1)).alias("files"))
                     .select(F.lit(feed).alias("feed"), "column_name", "first_landed_at", "files"))
    return _union(parts)


def ingest_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns discovered per feed over all landed files, and where first seen."""
    return schema_drift(Bronze.read(spark, folder))


def column_profile(bronze: Bronze) -> DataFrame:
    """One row per feed column: gaps, distinct values, lengths in characters, the
    most frequent value (ties: the lowest), and values that silver can't read.

    Values are counted on every map task first and then spread by column and value,
    so neither a frequent value nor a column of ids fills one task."""
    schema = "feed string, column_name string, value string, lost boolean, n long"
    columns = {f: _feed_columns(bronze.feed(f)) for f in FEEDS}
    # No row of its own, so that the columns of an empty feed are listed too.
    parts = [bronze.clientes.sparkSession.createDataFrame(
        [(f, c, None, False, 0) for f in FEEDS for c in columns[f]], schema)]
    for feed, names in columns.items():
        rows = TYPERS[feed](bronze.feed(feed), [F.col(c).alias(f"_raw_{c}") for c in names])
        entries = [F.struct(
            F.lit(c).alias("column_name"), F.col(f"_raw_{c}").alias("value"),
            (F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull() if c in FEED_COLUMNS[feed]
             else F.lit(False)).alias("lost")) for c in names]
        parts.append(rows.select(F.lit(feed).alias("feed"), F.inline(F.array(*entries)))
                     .withColumn("n", F.lit(1).cast("long")))
    values = _union(parts).groupBy("feed", "column_name", "value", "lost").agg(F.sum("n").alias("n"))
    some, length = F.col("value").isNotNull(), F.char_length("value").cast("int")

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))
    top = F.min(F.when(some, F.struct((-F.col("n")).alias("n"), "value")))
    return values.groupBy("feed", "column_name").agg(
        F.sum("n").alias("rows"), rows_where(~some).alias("nulls"), F.count("value").alias("distinct_values"),
        F.min(length).alias("min_length"), F.max(length).alias("max_length"), top.alias("_top"),
        rows_where(F.col("lost")).alias("lost")).select(
        "feed", "column_name", "rows", "nulls", "distinct_values", "min_length", "max_length",
        F.col("_top.value").alias("top_value"), F.coalesce(-F.col("_top.n"), F.lit(0)).alias("top_rows"), "lost")


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the landed feeds."""
    return column_profile(Bronze.read(spark, folder))


def rescued_by_file(bronze: Bronze) -> DataFrame:
    parts = []
    for feed in FEEDS:
        per = bronze.feed(feed).groupBy("landing_file").agg(
            F.count_if(F.col("_rescued_data").isNotNull()).alias("rescued_rows"),
            F.count(F.lit(1)).alias("total_rows"))
        parts.append(per.where(F.col("rescued_rows") > 0)
                     .select(F.lit(feed).alias("feed"), "landing_file", "rescued_rows",
                             "total_rows"))
    return _union(parts)


def ingest_rescued_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rescued records per landed file."""
    return rescued_by_file(Bronze.read(spark, folder))


def file_lineage(bronze: Bronze) -> DataFrame:
    parts = []
    for feed in FEEDS:
        per = bronze.feed(feed).groupBy("landing_file").agg(
            F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("landed_at"))
        parts.append(per.select(F.lit(feed).alias("feed"),
                                base_name("landing_file").alias("source_file"),
                                "rows", "landed_at"))
    return _union(parts)


def bronze_file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per feed and source file in bronze."""
    return file_lineage(Bronze.read(spark, folder))


def missing_files(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest paths that no listed path equals exactly (an empty file counts
    as present)."""
    return expected.select("path", "feed").join(listing.select("path"), "path", "left_anti")


def unexpected_files(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed files that the manifest does not name (reported, not fatal)."""
    return listing.select("path", "feed", "size_bytes", "modified_at").join(
        expected.select("path"), "path", "left_anti")


def landing_missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Expected delivery files absent from the landing listing."""
    return missing_files(spark.read.parquet(f"{folder}/expected_files.parquet"),
                         spark.read.parquet(f"{folder}/landing_files.parquet"))


def landing_unexpected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files that the delivery manifest does not name."""
    return unexpected_files(spark.read.parquet(f"{folder}/expected_files.parquet"),
                            spark.read.parquet(f"{folder}/landing_files.parquet"))

