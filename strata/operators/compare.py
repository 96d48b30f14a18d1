"""Differences between two versions of a table, as multisets of whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows are compared one by one only in the shares of a table that changed.
SHARES = 1 << 16


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after, added and removed.

    Rows are equal if all columns are, NULLs included; a row that is there n
    times must be found n times. Both tables have the same columns.

    Rows are dealt into ``SHARES`` by a hash of all columns. A share whose number of
    rows and sums of 64-bit row hashes are the same in both tables is taken as
    unchanged, so only rows of other shares are shuffled. Each distinct one is counted
    on every map task first, so one repeated very often costs no more than any other."""
    new, share = "_new", "_share"
    while new in before.columns:
        new += "_"
    while share in before.columns:
        share += "_"
    columns = before.columns
    rows = (before.withColumn(new, F.lit(-1)).unionByName(after.withColumn(new, F.lit(1)))
            .withColumn(share, F.pmod(F.hash(*columns), F.lit(SHARES))))
    digest = F.xxhash64(*columns)
    # Summed by halves, which can't overflow.
    halves = [F.shiftright(digest, 32), digest.bitwiseAND(F.lit(0xFFFFFFFF))]
    sums = [F.sum(F.col(new)), *[F.sum(half * F.col(new)) for half in halves]]
    same = rows.groupBy(share).agg(*[s.alias(f"_{i}") for i, s in enumerate(sums)])
    changed = same.where("_0 != 0 OR _1 != 0 OR _2 != 0").select(share)
    counts = (rows.join(F.broadcast(changed), share, "left_semi")
              .groupBy(*columns).agg(F.sum(new).alias("_change")))

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    change = F.col("_change")
    sizes = before.agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(
        after.agg(F.count(F.lit(1)).alias("rows_after")))
    return sizes.crossJoin(counts.agg(total(F.greatest(change, F.lit(0))).alias("added"),
                                      total(F.greatest(-change, F.lit(0))).alias("removed")))
