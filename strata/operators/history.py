"""Versions of a row over time: validity intervals and as-of joins.

The versions of a key are first reduced to one per date, on every map task, so a
key delivered over and over has no more versions than dates. An as-of join is an
ordinary join on the key with a condition on the interval: rows are shuffled
once, nothing is sorted by time across keys, and AQE splits the partition of a
key that holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dimensional import latest_per_key


def version_intervals(df: DataFrame, key: str, since: str, until: str = "valid_to",
                      current: str = "is_current") -> DataFrame:
    """One row per ``key`` and distinct ``since``, with the interval it held.

    A version holds from ``since`` (NULL: ever since) up to but not including
    ``until``, the key's next later ``since``; the latest version has a NULL
    ``until`` and ``current`` set. Of several rows with the same key and date the
    greatest by the remaining columns is kept."""
    versions = latest_per_key(df, [key, since], [])
    by_time = Window.partitionBy(key).orderBy(F.col(since).asc_nulls_first())
    following = F.lead(F.struct(since)).over(by_time)
    return versions.withColumn("_next", following).select(
        *df.columns, F.col(f"_next.{since}").alias(until), F.col("_next").isNull().alias(current))


def as_of_join(rows: DataFrame, key: str, at: str, versions: DataFrame, version_key: str,
               since: str, attributes: dict[str, str], until: str = "valid_to") -> DataFrame:
    """Add the attributes of the version that held at each row's time ``at``.

    ``versions`` comes from :func:`version_intervals`; as its intervals don't
    overlap, every row stays exactly once. ``attributes`` maps new names to
    columns of ``versions``; they are NULL for a row older than the key's first
    version and for an unknown key."""
    v = versions.select(F.col(version_key).alias("_key"), F.col(since).alias("_since"),
                        F.col(until).alias("_until"),
                        *[F.col(column).alias(name) for name, column in attributes.items()])
    held = ((F.col("_since").isNull() | (F.col("_since") <= F.col(at)))
            & (F.col("_until").isNull() | (F.col(at) < F.col("_until"))))
    return rows.join(v, (F.col(key) == F.col("_key")) & held, "left").select(*rows.columns, *attributes)
