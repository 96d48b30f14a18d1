"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are laid end to end in hashed order, and its target
fixes how many words of this stream the mix takes: full rounds, then a last
part. A schedule of golden-ratio points, mapped through the sources' shares,
only orders them: the n-th slot of a source stands where the n-th of equal
parts of its words begins, and what lies between two slots is spread evenly
over the way from one to the next. So every stretch of the mix holds the
sources in their target proportions, whatever their sizes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import WORD, read_documents, running_totals, stored

GOLDEN = (math.sqrt(5) - 1) / 2
WEIGHTS = (5.0, 2.0, 1.0)


def target_words(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its size,
    what is over goes to the others by weight until none is over."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(total, most * sum(sizes))
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if level * weights[i] > most * sizes[i]]
        for i in full or list(open_):
            targets[i] = most * sizes[i] if full else level * weights[i]
            left -= targets[i]
            open_.remove(i)
    return targets


def schedule(words: list[int], slots: int, least: int = 16) -> pd.DataFrame:
    """The slots: slot, source_no, part, and gap, the way to the source's next slot.

    Sources have slots by their words, but ``least`` at least, so that each is
    spread over the whole mix; only one without words has none."""
    total = max(sum(words), 1)
    wanted = np.array([max(least, round(slots * n / total)) if n else 0 for n in words], dtype=np.int64)
    count = int(wanted.sum())
    points = (np.arange(count) + 0.5) * GOLDEN % 1.0
    source = np.searchsorted(np.cumsum(wanted) / max(count, 1), points, side="right")
    slot = np.argsort(source, kind="stable")
    source = source[slot]
    part = np.arange(count) - np.searchsorted(source, source)
    last = np.append(source[1:] != source[:-1], True)[:count]
    gap = np.where(last, count, np.append(slot[1:], count)[:count]) - slot
    return pd.DataFrame({"slot": slot, "source_no": source, "part": part, "gap": gap})


def _sized(docs: DataFrame, carried: Column) -> DataFrame:
    """What the mix needs of each document, and ``carried`` as ``doc``."""
    return docs.select(
        carried.alias("doc"), "source",
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", "source").alias("draw"), F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("key"))


def _placed(rows: DataFrame, totals: DataFrame, share: float, most: int, slots: int):
    """Documents placed in their source's stream, and the slots. ``words`` is
    what the mix takes of the source, ``parts`` the number of its slots.

    ``totals`` has a row per source; these come to the driver."""
    spark = rows.sparkSession
    found = sorted(totals.collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = target_words(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))],
                           share * sum(sizes), most)
    words = [round(t) or math.ceil(t) for t in targets]
    taken = schedule(words, slots)
    parts = np.bincount(taken["source_no"], minlength=len(sizes))
    numbers = spark.createDataFrame(
        [(r["source"], i, sizes[i], float(targets[i]), words[i], int(parts[i])) for i, r in enumerate(found)],
        "name string, source_no int, source_size long, target double, words long, parts long")
    rows = rows.join(numbers, rows.source.eqNullSafe(numbers.name)).drop("source", "name")
    placed = running_totals(rows, "source_no", ["draw", "id", "key"], "size")
    return placed, spark.createDataFrame(taken, "slot long, source_no int, part long, gap long")


def _ordered(copies: DataFrame, slots: DataFrame) -> DataFrame:
    """Adds ``position``, the place in the mix of a copy that starts at ``word``
    of the words taken from its source; null for copies beyond these.

    A drawn word of the copy decides, so that sources of a single document
    don't all stand at the front."""
    drawn = F.pmod(F.xxhash64("draw", "id"), F.lit(1 << 20)) / (1 << 20)
    inside = F.floor(F.least("size", F.col("words") - F.col("word")) * drawn)
    reached = (F.col("word") + inside) * F.col("parts") / F.greatest("words", F.lit(1))
    return (copies.withColumn("reached", F.when(F.col("word") < F.col("words"), reached))
            .withColumn("part", F.floor("reached"))
            .join(F.broadcast(slots), ["source_no", "part"], "left")
            .withColumn("position", F.col("slot") + F.col("gap") * (F.col("reached") - F.col("part"))))


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source").agg(F.sum("size").alias("size"))


def mixed_words(docs: DataFrame, share: float = 1.5, most: int = 2,
                slots: int = 1 << 17) -> DataFrame:
    """One row per document: doc_id, size (words), source_size, target (words
    for the source), taken, the words of the document that the mix takes,
    repeats counted, and position, where in the mix it first stands (in slots;
    null if it is left out).

    Sources, ordered by code point with null last, weigh 5, 2, 1, repeating.
    The words taken from a source add up to its target, rounded. Documents
    without words, null texts among them, take part with 0 words. Repeated
    rows are rows of their own."""
    rows = stored(_sized(docs, F.col("doc_id")), "mixing")
    placed, taken = _placed(rows, _totals(rows), share, most, slots)
    rounds = F.floor(F.col("words") / F.greatest("source_size", F.lit(1)))
    last = F.col("words") - rounds * F.col("source_size") - F.col("start")
    return (_ordered(placed.withColumn("word", F.col("start")), taken)
            .select(F.col("doc").alias("doc_id"), "size", "source_size", "target",
                    (rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", last))).cast("long").alias("taken"),
                    "position"))


def mix_documents(docs: DataFrame, share: float = 1.5, most: int = 2,
                  slots: int = 1 << 17) -> DataFrame:
    """The mix itself: whole documents in schedule order, repeated or left out
    as their source's target asks. A document is taken as often as its first
    word is. Columns are those of ``docs``."""
    rows = _sized(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    placed, taken = _placed(rows, _totals(rows), share, most, slots)
    again = F.floor((F.col("words") - 1 - F.col("start")) / F.greatest("source_size", F.lit(1)))
    copies = (placed.where("start < words").withColumn("round", F.explode(F.sequence(F.lit(0).cast("long"), again)))
              .withColumn("word", F.col("round") * F.col("source_size") + F.col("start")))
    return (_ordered(copies, taken)
            .repartitionByRange("position").sortWithinPartitions("position", "source_no", "place")
            .select("doc.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    return mixed_words(read_documents(spark, folder))
