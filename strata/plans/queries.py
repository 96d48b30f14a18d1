"""Query entry points for the silver and gold layers and their maintenance.

Each function takes ``(spark, folder)`` with ``folder`` holding the bronze
tables, and returns a DataFrame. Functions that store tables write below a
fresh workspace in the session's shared checkpoint folder.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans import reports
from strata.plans.retail import (
    BRONZE_TABLES,
    FEEDS,
    Bronze,
    Gold,
    Silver,
    dim_calendar as calendar_table,
    silver,
)
from strata.session import new_workspace, side_by_side
from strata.sources import storage


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid version of each customer, stored as the dimension table."""
    return _refreshed(spark, folder, "dim_cliente")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product that passes the price and stock rules, stored as the
    dimension table beside the number of rows each rule dropped."""
    return _refreshed(spark, folder, "dim_producto")


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The generated calendar (independent of the tables)."""
    return calendar_table(spark)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact at order-line grain, stored as the fact table beside the
    number of rows each rule dropped."""
    return _refreshed(spark, folder, "fact_ventas")


# ------------------------------------------------------------------- refresh

class GoldRefresh:
    """Replace the four gold tables from one silver snapshot.

    Each table gets a new published version, so readers switch from the old
    to the new table in one step.

    The silver DataFrames are resolved once, so all four tables read the
    same files; the rule drop counts of the product dimension and the fact
    are available in ``rule_drops`` after :meth:`run`, and stay beside each
    table in ``_rule_drops/<version>.json``."""

    def __init__(self, spark: SparkSession, silver_tables: Silver, target: str,
                 tables: list[str] | None = None):
        self.spark = spark
        self.silver = silver_tables
        self.target = target
        self.names = tables
        self.observations = {"dim_producto": Observation("dim_producto_rules"),
                             "fact_ventas": Observation("fact_ventas_rules")}
        self.rule_drops: dict[str, dict] = {}

    def run(self) -> dict[str, int]:
        gold = Gold.from_silver(self.spark, self.silver, self.observations)
        chosen = {n: df for n, df in gold.tables().items()
                  if self.names is None or n in self.names}
        versions = dict(zip(chosen, side_by_side(
            lambda name: storage.publish(chosen[name], f"{self.target}/{name}"), chosen)))
        self.rule_drops = {k: o.get for k, o in self.observations.items()
                           if k in chosen}
        for name, drops in self.rule_drops.items():
            storage.write_text(self.spark, f"{self.target}/{name}/_rule_drops/{versions[name]}.json",
                               json.dumps(drops))
        return dict(zip(chosen, side_by_side(
            lambda name: storage.read_current(self.spark, f"{self.target}/{name}").count(), chosen)))

    def gold(self) -> Gold:
        return Gold(**{n: storage.read_current(self.spark, f"{self.target}/{n}")
                       for n in ("dim_cliente", "dim_producto", "dim_fecha", "fact_ventas")})


def _refreshed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Refresh one gold table from the folder's bronze tables and read it."""
    target = f"{new_workspace(spark, table)}/gold"
    GoldRefresh(spark, Silver.from_bronze(Bronze.read(spark, folder)), target, [table]).run()
    return storage.read_current(spark, f"{target}/{table}")


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four gold tables from the current silver data; report sizes."""
    ws = new_workspace(spark, "gold_refresh")
    job = GoldRefresh(spark, Silver.from_bronze(Bronze.read(spark, folder)), f"{ws}/gold")
    sizes = job.run()
    return spark.createDataFrame(list(sizes.items()), "table_name string, rows bigint")


def gold_rule_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Rows checked and rule violations of the product dimension and the fact,
    as observed while the gold refresh wrote them (one row per rule)."""
    ws = new_workspace(spark, "gold_rule_drops")
    job = GoldRefresh(spark, Silver.from_bronze(Bronze.read(spark, folder)), f"{ws}/gold")
    job.run()
    rows = []
    for table, metrics in job.rule_drops.items():
        for rule, n in metrics.items():
            if rule != "_rows":
                rows.append((table, rule, int(metrics["_rows"]), int(n)))
    return spark.createDataFrame(
        rows, "table_name string, rule_name string, checked_rows bigint, violations bigint")


def _long_form(df: DataFrame, report: str, groups: list[str], measures: list[str]) -> DataFrame:
    group = (F.to_json(F.struct(*[F.col(g) for g in groups])) if groups
             else F.lit(None).cast("string"))
    entries = F.array(*[F.struct(F.lit(m).alias("measure"),
                                 F.col(m).cast("double").alias("value")) for m in measures])
    return df.select(F.lit(report).alias("report"), group.alias("group_key"),
                     F.explode(entries).alias("e")).select("report", "group_key", "e.*")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All seven dashboard reports from one stored gold snapshot, in long form
    (report, group_key as JSON, measure, value). Each report joins only the
    dimensions its grouping needs."""
    ws = new_workspace(spark, "dashboard")
    job = GoldRefresh(spark, Silver.from_bronze(Bronze.read(spark, folder)), f"{ws}/gold")
    job.run()
    model = reports.sales_model(job.gold())
    parts = []
    for name, fn in reports.DASHBOARD.items():
        out = fn(model)
        measures = [c for c in out.columns if c in ("count", "share", "SUM_TOTAL", "SUM_QTY")]
        groups = [c for c in out.columns if c not in measures]
        parts.append(_long_form(out, name, groups, measures))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ------------------------------------------------------ incremental upkeep

def _landing_batches(spark: SparkSession, folder: str, feeds: list[str],
                     target: str) -> Iterator[tuple[str, str, DataFrame]]:
    """(feed, landing file, its bronze rows) in landing order. The bronze tables
    are split by file once, so that a batch reads only its own rows."""
    bronze = Bronze.read(spark, folder)
    split, files = {}, []
    for feed in feeds:
        raw = bronze.feed(feed)
        files += [(r.t, feed, r.landing_file) for r in
                  raw.groupBy("landing_file").agg(F.min("landed_at").alias("t")).collect()]
        raw.write.partitionBy("landing_file").parquet(f"{target}/{feed}")
        split[feed] = spark.read.schema(raw.schema).parquet(f"{target}/{feed}")
    for _, feed, name in sorted(files, key=lambda f: tuple((v is not None, v) for v in f)):
        yield feed, str(name), split[feed].where(F.col("landing_file").eqNullSafe(name))
