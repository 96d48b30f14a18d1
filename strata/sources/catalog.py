"""Stored tables under names, so that SQL users need no paths.

A name is an external table over one published version of the data. A refresh
points it at the next version in a single step: queries see the old rows or the
new ones, never a mixture, and nothing is copied or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, schema: str, table: str, path: str, comment: str,
                   quality: str | None = None) -> None:
    """Make the Parquet data at ``path`` available as ``schema.table``, with a
    comment and, as the table property ``quality``, its layer. An existing name is
    pointed at ``path``; if its columns have changed, it is declared anew."""
    name = f"`{schema}`.`{table}`"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    columns = spark.read.parquet(path).schema
    if spark.catalog.tableExists(f"{schema}.{table}"):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in columns]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_text(path)}")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # external: its data stay
    tag = f" TBLPROPERTIES ('quality' = {_text(quality)})" if quality else ""
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {_text(path)} COMMENT {_text(comment)}{tag}")


def describe_tables(spark: SparkSession, schemas: list[str]) -> DataFrame:
    """schema_name, table_name, comment, quality and rows of every table that SQL
    finds in ``schemas``."""
    found = []
    for schema in schemas:
        for table in spark.catalog.listTables(schema):
            if table.isTemporary:
                continue
            name = f"`{schema}`.`{table.name}`"
            properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
            found.append((schema, table.name, table.description, properties.get("quality"),
                          spark.sql(f"SELECT count(*) FROM {name}").first()[0]))
    return spark.createDataFrame(
        found, "schema_name string, table_name string, comment string, quality string, rows bigint")
