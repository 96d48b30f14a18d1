"""Rebuilding silver and gold for the whole history from stored bronze.

When a quality rule changes, rows that were dropped or kept long ago may now go
the other way. Bronze holds every delivered row, so the tables can be rebuilt
without the landing files. Each rebuild publishes a new version of every table,
and the version before it stays to compare with.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.predicates import one_of
from strata.operators.compare import row_changes
from strata.operators.quality import Rule
from strata.plans.retail import BRONZE_TABLES, FEEDS, SEGMENTS, SILVER_RULES, SILVER_TABLES, Bronze, Gold, Silver
from strata.session import new_workspace
from strata.sources import storage
from strata.sources.catalog import describe_tables, register_table


def with_check(rules: dict[str, list[Rule]], table: str, name: str, check) -> dict[str, list[Rule]]:
    """The rules of all tables with another check under one rule's name."""
    if name not in [r.name for r in rules[table]]:
        raise ValueError(f"{table} has no rule {name}")
    changed = [replace(r, check=check) if r.name == name else r for r in rules[table]]
    return {**rules, table: changed}


class Rebuild:
    """Silver and gold tables below ``target``, rebuilt as a whole from bronze."""

    def __init__(self, spark: SparkSession, bronze: Bronze, target: str):
        self.spark = spark
        self.bronze = bronze
        self.target = target
        self.tables = [*SILVER_TABLES.values(), "dim_cliente", "dim_producto", "dim_fecha", "fact_ventas"]

    def run(self, rules: dict[str, list[Rule]] | None = None) -> dict[str, int]:
        """Publish a new version of every table; returns the version numbers.
        Gold is built from the silver tables stored just before."""
        silver = Silver.from_bronze(self.bronze, rules=rules)
        versions = {SILVER_TABLES[f]: storage.publish(silver.feed(f), f"{self.target}/{SILVER_TABLES[f]}")
                    for f in FEEDS}
        stored = Silver(**{f: storage.read_current(self.spark, f"{self.target}/{SILVER_TABLES[f]}") for f in FEEDS})
        gold = Gold.from_silver(self.spark, stored)
        return versions | {name: storage.publish(df, f"{self.target}/{name}") for name, df in gold.tables().items()}

    def register(self, comments: dict[str, str]) -> None:
        """Point the SQL names of all tables, in the schemas silver and gold, at
        their latest version."""
        for table in self.tables:
            quality = "silver" if table in SILVER_TABLES.values() else None
            register_table(self.spark, quality or "gold", table,
                           storage.current_path(self.spark, f"{self.target}/{table}"), comments[table], quality)

    def changes(self, before: dict[str, int], after: dict[str, int]) -> DataFrame:
        """Rows added to and removed from every table between two rebuilds."""
        def version(table: str, number: int) -> DataFrame:
            return self.spark.read.parquet(f"{self.target}/{table}/v={number}")
        return reduce(DataFrame.unionByName, [
            row_changes(version(t, before[t]), version(t, after[t])).select(F.lit(t).alias("table_name"), "*")
            for t in self.tables])


# What SQL users read beside each table's name.
COMMENTS = {
    "clientes_raw": "Ingesta cruda de clientes",
    "productos_raw": "Ingesta cruda de productos",
    "pedidos_raw": "Ingesta cruda de pedidos",
    "detalle_pedidos_raw": "Ingesta cruda de detalle de pedidos",
    "clientes": "Clientes validados",
    "productos": "Productos validados",
    "pedidos": "Pedidos validados",
    "detalle_pedidos": "Detalle de pedidos validado",
    "dim_cliente": "Dimension de clientes",
    "dim_fecha": "Dimension calendario",
    "dim_producto": "Dimension de productos",
    "fact_ventas": "Tabla de hechos de pedidos",
}


def _stored_bronze(spark: SparkSession, folder: str, target: str) -> Bronze:
    raw = Bronze.read(spark, folder)
    for feed in FEEDS:
        raw.feed(feed).write.parquet(f"{target}/{BRONZE_TABLES[feed]}")
    return Bronze.read(spark, target, suffix="")


def sql_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All twelve tables as SQL finds them in the schemas bronze, silver and gold."""
    ws = new_workspace(spark, "sql_tables")
    job = Rebuild(spark, _stored_bronze(spark, folder, f"{ws}/bronze"), f"{ws}/tables")
    job.run()
    for table in BRONZE_TABLES.values():
        register_table(spark, "bronze", table, f"{ws}/bronze/{table}", COMMENTS[table], "bronze")
    job.register(COMMENTS)
    return describe_tables(spark, ["bronze", "silver", "gold"]).where(F.col("table_name").isin(*COMMENTS))


def rule_change_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """What changes in every table once the segment rule also accepts Corporate
    customers, over the whole history."""
    ws = new_workspace(spark, "backfill")
    job = Rebuild(spark, _stored_bronze(spark, folder, f"{ws}/bronze"), f"{ws}/tables")
    before = job.run()
    after = job.run(with_check(SILVER_RULES, "clientes", "category_segmento",
                               lambda: one_of("segmento", [*SEGMENTS, "Corporate"])))
    return job.changes(before, after)
