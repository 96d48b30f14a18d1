"""SimHash near-duplicates: link fingerprints within a few differing bits.

Fingerprints that differ in at most ``radius`` of 64 bits agree wholly in at
least two of ``radius + 2`` bit blocks. Every pair of blocks therefore deals
the distinct fingerprints into shards, and each shard is searched by a BK-tree:
children hang under their parent by integer Hamming distance, and a search
follows only the edges that can lead within the radius. Shards too large for
one tree are split, and the trees of all pairs of parts are built.

A tree reports only links that join two groups not joined before, so a group
of m near copies yields fewer than m links. Connected components of the links
are found by alternating star contraction, entirely in DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_documents, stored

SEED = 42
TREE_SIZE = 20_000


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included. A bit is 1
    if it is set in over half of the hashes. No words: 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - shingle)
    hashed = xxhash.xxh64_intdigest
    hashes = [hashed(joined[a:b], SEED) for a, b in
              zip(starts[:last + 1].tolist(), ends[min(shingle, len(words)) - 1:].tolist())]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


class BKTree:
    """Fingerprints by Hamming distance, with the groups they are linked to."""

    def __init__(self, radius: int):
        self.radius = radius
        self.prints: list[int] = []
        self.children: list[dict[int, int]] = []
        self.group: list[int] = []
        self.one_group: list[bool] = []  # the node's subtree is known to be one group

    def find(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = self.group[self.group[i]]
            i = self.group[i]
        return i

    def add(self, new: int) -> Iterator[int]:
        """Insert a fingerprint; yields one member of each group it joins."""
        me, radius = len(self.prints), self.radius
        self.prints.append(new)
        self.children.append({})
        self.group.append(me)
        self.one_group.append(True)
        if not me:
            return
        stack = [0]
        while stack:
            node = stack.pop()
            same = self.find(node) == self.find(me)
            if same and self.one_group[node]:
                continue
            distance = (self.prints[node] ^ new).bit_count()
            if distance <= radius and not same:
                self.group[self.find(me)] = self.find(node)
                yield self.prints[node]
            stack.extend(child for edge, child in self.children[node].items()
                         if distance - radius <= edge <= distance + radius)
        node = 0
        while node is not None:
            self.one_group[node] &= self.find(node) == self.find(me)
            distance = (self.prints[node] ^ new).bit_count()
            parent, node = node, self.children[node].get(distance)
        self.children[parent][distance] = me


def _link_shards(radius: int):
    """For rows sorted by shard: the links of each shard's tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row, value) for b in batches for row, value in zip(
            zip(*(b.column(c).to_pylist() for c in ("shard", "part", "other"))),
            b.column("print").to_numpy().view(np.uint64).tolist()))
        found: list[tuple[int, int]] = []
        for _, members in groupby(rows, key=lambda r: r[0]):
            tree = BKTree(radius)
            for _, value in members:
                found += [(value, other) for other in tree.add(value)]
            if len(found) >= 10_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)
    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def link_prints(prints: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values lying within
    ``radius`` bits of each other, directly or by way of others."""
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(blocks)]
    signed = [m - (1 << 64) if m >> 63 else m for m in
              (masks[i] | masks[j] for i, j in combinations(range(blocks), 2))]
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("print").bitwiseAND(F.lit(m)))
                     for n, m in enumerate(signed)])
    rows = prints.select("print", F.explode(keys).alias("shard"))
    counts = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    rows = (rows.join(counts, "shard")
            .withColumn("parts", F.ceil(F.col("members") / tree_size))
            .withColumn("own", F.pmod(F.xxhash64("print"), "parts"))
            .withColumn("each", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("shard", F.least("own", "each").alias("part"),
                    F.greatest("own", "each").alias("other"), "print"))
    return (rows.repartition("shard", "part", "other")
            .sortWithinPartitions("shard", "part", "other", "print")
            .mapInArrow(_link_shards(radius), "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): rows node, root, the root being
    the smallest node of the component. Nodes without a link don't appear.

    Alternates large stars (every greater neighbour to the smallest one) and
    small stars (every smaller neighbour likewise) until nothing changes; each
    round is written to shared storage."""
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = stored(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(low.select("a", "low")).distinct(), "links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t, shingle) for t in b.column("text").to_pylist()],
                              dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(prints)], ["doc_id", "print"])
    return run


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: doc_id, print (signed 64 bits) and component_id,
    the smallest doc_id reachable over links of at most ``radius`` bits.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows are kept. A null doc_id belongs to its component without
    naming it; if all its ids are null, so is component_id."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(ids.mapInArrow(_fingerprints(shingle), "doc_id long, print long"), "simhash")
    firsts = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash")
    roots = components(link_prints(firsts, radius)).withColumnRenamed("node", "print")
    named = firsts.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return (rows.join(named.join(names, "root").select("print", "component_id"), "print")
            .select("doc_id", "print", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id,
    or any if all ids are missing. Every row is judged by its own text, so of
    different texts under one id none is lost; of equal rows one stays."""
    key = "_near_duplicate"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle, radius)
    rows = groups.select(F.col("doc_id").alias(key), "component_id").distinct().join(
        keyed.select(key, "doc_id").distinct(), key)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("first")
    kept = rows.groupBy("component_id").agg(first).select(f"first.{key}")
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        "component_id")
