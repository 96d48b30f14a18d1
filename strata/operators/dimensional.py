"""Dimension-building operators: latest / one row per key, key lookups and a
generated calendar.

Latest-per-key is an aggregation of ``max(struct(order columns..., payload))``
rather than a window: struct comparison is field by field with NULL lowest,
which is exactly "greatest row, nulls lowest", and an aggregate is
pre-combined on every map task, so a key that holds a large share of all rows
never lands whole in one task. Ties on every ordering column are broken by the
remaining columns, so the pick is deterministic under any partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.convert import date_key


def greatest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one whole row per ``keys``: the greatest by ``order`` (each column
    compared by value, text by code point, NULL lowest), then by the remaining
    columns in schema order. Output keeps ``df``'s columns and order."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = order + rest
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c)
                        for c in df.columns])


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Newest row per key by ``order`` (NULL oldest), no history kept; ties go
    to the greatest remaining columns."""
    return greatest_per_key(df, keys, order)


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One whole row per key, chosen deterministically: the greatest by the
    other columns in schema order, NULL lowest."""
    return greatest_per_key(df, keys, [c for c in df.columns if c not in keys])


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Unique non-null values of one key column, so a lookup cannot multiply rows."""
    out = df.select(F.col(key).alias(alias or key)).where(F.col(alias or key).isNotNull())
    return out.distinct()


def lookup_key(df: DataFrame, keys: DataFrame, fk: str, out: str,
               keep_missing: bool = True) -> DataFrame:
    """Add ``out`` = ``df[fk]`` when ``keys`` (one column) holds that value.

    With ``keep_missing`` every row stays and ``out`` is NULL on a miss; the
    key set is de-duplicated first so rows never multiply. Without it, rows
    whose key is missing are removed by a semi join, which needs no
    de-duplication step at all. The join strategy is left to the planner:
    AQE broadcasts the key side when its measured size is small and
    otherwise runs a sort-merge join whose skewed partitions (a hot key) it
    splits."""
    kcol = keys.columns[0]
    if not keep_missing:
        k = keys.select(F.col(kcol).alias("_lk_key"))
        kept = df.join(k, df[fk] == k["_lk_key"], "left_semi")
        return kept.withColumn(out, F.col(fk))
    k = distinct_keys(keys, kcol, "_lk_key")
    joined = df.join(k, df[fk] == k["_lk_key"], "left")
    return joined.withColumn(out, F.col("_lk_key")).drop("_lk_key")


def calendar(spark: SparkSession, start: dt.date = dt.date(2000, 1, 1),
             end: dt.date = dt.date(2050, 12, 31), extend_to_today: bool = True) -> DataFrame:
    """One row per day from ``start`` to the later of ``end`` and today.

    Columns: date_id (yyyymmdd), fecha, anio, trimestre, mes, dia, semana (ISO
    week), nombre_dia (English day name), dia_semana (1 = Sunday), dia_anio.
    The size is fixed by the bounds (18,628 rows by default), so joins may
    broadcast it safely.
    """
    last = F.greatest(F.lit(end), F.current_date()) if extend_to_today else F.lit(end)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), last, F.expr("INTERVAL 1 DAY"))).alias("fecha"))
    d = F.col("fecha")
    return days.select(
        date_key(d).alias("date_id"),
        d.alias("fecha"),
        F.year(d).alias("anio"),
        F.quarter(d).alias("trimestre"),
        F.month(d).alias("mes"),
        F.dayofmonth(d).alias("dia"),
        F.weekofyear(d).alias("semana"),
        F.date_format(d, "EEEE").alias("nombre_dia"),
        F.dayofweek(d).alias("dia_semana"),
        F.dayofyear(d).alias("dia_anio"),
    )
