"""Helpers shared by the corpus operators: storage, words, running totals."""

from __future__ import annotations

import os

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_workspace

# A word is a run of characters other than space, tab, newline, vertical tab,
# form feed and carriage return. bytes.split() cuts at exactly these.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared job storage and read back.

    Cuts the lineage: an executor lost later costs a read of these files, not
    the work that made them."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column) -> Column:
    """Fold 0 to 4 of a document: CRC-32 of its id as text, modulo 5."""
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5).cast("int")


def running_totals(rows: DataFrame, by: str, order: list[str], size: str,
                   bits: int = 12) -> DataFrame:
    """Adds ``start``, the sum of ``size`` over all earlier rows of the same
    ``by`` value, and ``place``, the number of those rows.

    ``order[0]`` must be an evenly spread 64-bit hash. Its top bits cut every
    ``by`` value into 2**bits runs that are summed side by side, so a value
    holding most of the rows is never sorted by one task. ``by`` has no nulls.
    """
    rows = rows.withColumn("_run", F.shiftright(order[0], 64 - bits))
    before = Window.partitionBy(by).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy(by, "_run")
            .agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows"))
            .select(by, "_run",
                    F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_size0"),
                    F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows0")))
    inside = Window.partitionBy(by, "_run").orderBy(*order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_in", F.coalesce(F.sum(size).over(earlier), F.lit(0)))
            .withColumn("_nth", F.row_number().over(inside) - 1)
            .join(runs, [by, "_run"])
            .withColumn("start", F.col("_size0") + F.col("_in"))
            .withColumn("place", F.col("_rows0") + F.col("_nth"))
            .drop("_run", "_in", "_nth", "_size0", "_rows0"))


class WordHashes(dict):
    """64-bit hashes of words (as bytes), remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > 500_000:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(a: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    a = (a ^ a >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    a = (a ^ a >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return a ^ a >> np.uint64(31)
