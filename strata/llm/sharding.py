"""Sharding: deal documents into contiguous shards of near-equal bytes.

Equal texts form one atomic group. Groups are ordered by a 64-bit hash of
their text and cut into shards at the smallest capacity that suffices, found
by binary search with a greedy check (minimax contiguous partition).

The search never sees single documents. It works on the byte sizes of hash
ranges and asks Spark for finer sizes only where a cut may fall, until those
ranges are single groups; the answer is exact for any corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_documents, running_totals, stored

FIRST_BITS = 14
MORE_BITS = 8


@dataclass(frozen=True, order=True)
class Range:
    """A range of neighbouring groups: the last hash in it, its bytes, the
    hash bits that name it, and whether it is a single group."""
    last: int
    size: int
    bits: int
    single: bool


def _ranges(groups: DataFrame, bits: int, within: list[Range]) -> list[Range]:
    """Sizes of the hash ranges of ``bits`` bits, inside ``within`` if given."""
    if within:
        shift = 64 - within[0].bits
        groups = groups.where(F.shiftright("key", shift).isin([r.last >> shift for r in within]))
    rows = (groups.groupBy(F.shiftright("key", 64 - bits))
            .agg(F.min("key").alias("first"), F.max("key").alias("last"),
                 F.sum("size").alias("size")).collect())
    return [Range(r["last"], r["size"], bits, r["first"] == r["last"]) for r in rows]


class _Search:
    """Greedy shard ends over ranges whose inner group borders are partly unknown."""

    def __init__(self, ranges: list[Range], shards: int):
        self.ranges, self.shards = ranges, shards
        self.edges = [0, *accumulate(r.size for r in ranges)]
        self.total = self.edges[-1]

    def border(self, limit: int, hopeful: bool) -> int:
        """The last group border up to ``limit``; hopeful: a range not yet
        split is taken to have a border anywhere."""
        if limit >= self.total:
            return self.total
        i = bisect_right(self.edges, limit) - 1
        return limit if hopeful and not self.ranges[i].single else self.edges[i]

    def ends(self, capacity: int, hopeful: bool, at: int = 0, shards: int = 0) -> list[int]:
        out = []
        for _ in range(shards or self.shards):
            at = self.border(at + capacity, hopeful)
            out.append(at)
        return out

    def capacity(self, hopeful: bool) -> int:
        low, high = 0, self.total
        while low < high:
            middle = (low + high) // 2
            if self.ends(middle, hopeful)[-1] == self.total:
                high = middle
            else:
                low = middle + 1
        return low

    def unsure(self) -> list[Range]:
        """Ranges to split before capacity and cuts are certain."""
        low = self.ends(self.capacity(True), False)
        high = self.ends(self.capacity(False), True)
        found = set()
        for a, b in zip(low, high):
            first = max(0, bisect_right(self.edges, a) - 1)
            found.update(r for r in self.ranges[first:bisect_right(self.edges, b)] if not r.single)
        return sorted(found)

    def cuts(self) -> list[int]:
        """The last hash of every shard but the final one. Each shard ends at
        the border nearest to a fair share of what is left, if the rest then
        still fits the capacity, and else where the greedy check ends it."""
        capacity, at, out = self.capacity(False), 0, []
        for left in range(self.shards - 1, 0, -1):
            fair = at + (self.total - at) // (left + 1)
            i = bisect_left(self.edges, fair)
            choices = sorted(self.edges[max(0, i - 1):i + 1], key=lambda e: abs(e - fair))
            at = next((e for e in choices if at <= e <= at + capacity
                       and self.ends(capacity, False, e, left)[-1] == self.total),
                      self.border(at + capacity, False))
            i = bisect_left(self.edges, at)
            out.append(self.ranges[i - 1].last if i else -(1 << 63))
        return out


def find_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Hash values that end each shard but the last. ``groups``: key, size."""
    ranges = _ranges(groups, FIRST_BITS, [])
    while True:
        search = _Search(sorted(ranges), shards)
        unsure = search.unsure()
        if not unsure:
            return search.cuts() if ranges else [0] * (shards - 1)
        ranges = [r for r in ranges if r not in set(unsure)]
        for bits in {r.bits for r in unsure}:
            ranges += _ranges(groups, min(64, bits + MORE_BITS),
                              [r for r in unsure if r.bits == bits])


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shard_of(key: Column, cuts: list[int]) -> Column:
    """Shard number of a group's hash."""
    return sum(((key > cut).cast("int") for cut in cuts), F.lit(0))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    Size is the text's UTF-8 bytes plus 1. Equal texts share a shard; a null
    text counts as an empty one. ``slot`` numbers the rows of a shard from 0
    in an order drawn by hash. Repeated rows and null ids are kept, an empty
    table gives an empty result, other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), text_key(F.col("text")).alias("key")), "sharding")
    cuts = find_cuts(rows.select("key", "size"), shards)
    rows = (rows.withColumn("shard", shard_of(F.col("key"), cuts))
            .withColumn("draw", F.xxhash64("doc_id", "key")))
    return (running_totals(rows, "shard", ["draw", "doc_id", "key"], "size")
            .select("doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write the whole documents below ``path``, one ``shard=<n>`` folder per
    shard. The text is read and written once and not shuffled."""
    sized = docs.select(text_key(F.col("text")).alias("key"),
                        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    cuts = find_cuts(stored(sized, "sharding"), shards)
    (docs.withColumn("shard", shard_of(text_key(F.col("text")), cuts))
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document: eight shards, near-equal in bytes."""
    return shard_documents(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
