"""Exact top-k search by no-random-access aggregation.

The candidates of a cell are kept as one list per vector component, sorted by
value. A query reads all lists from their best end at once. What it has read
bounds every candidate's score from below and above; once few candidates can
still reach the k-th best lower bound, reading stops and their final scores are
resolved. Queries and candidates meet in a grid of cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
CANDIDATES = 8192
QUERIES = 2048
TOGETHER = 256  # queries that read the lists together


class SortedLists:
    """Candidate vectors as one sorted list per component, best end first for
    a positive weight and read from the other end for a negative one."""

    def __init__(self, vectors: np.ndarray):
        self.both = np.hstack([vectors, -vectors])  # the lists of positive and of negative weights
        order = np.argsort(-self.both, axis=0, kind="stable")
        self.place = np.empty_like(order)
        np.put_along_axis(self.place, order, np.arange(len(order))[:, None], axis=0)
        self.values = np.take_along_axis(self.both, order, axis=0)

    def contenders(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query (a row) its number and the candidates that may be
        among its k best, ties included. The queries read on together, each
        until no more than an eighth of the candidates are left."""
        n = len(self.both)
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)]).T
        open_, depth = np.arange(len(queries)), max(1, n // 16)
        while len(open_):
            read = self.place < depth
            bounds = []
            for unread in (self.values[-1], self.values[depth - 1]):  # the worst and the best still to come
                bounds.append(np.where(read, self.both, unread) @ weights[:, open_])
            lower, upper = bounds
            bar = np.partition(lower, n - k, axis=0)[n - k] if n > k else lower.min(axis=0)
            able = upper >= bar
            done = (able.sum(axis=0) <= max(n // 8, k)) | (depth >= n)
            for column in np.flatnonzero(done):
                yield open_[column], np.flatnonzero(able[:, column])
            open_, depth = open_[~done], min(n, depth * 2)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = column.to_pylist()
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _best(k: int):
    def run(table: pa.Table) -> pa.Table:
        is_query = np.array(table["is_query"].to_pylist(), dtype=bool)
        width = max(map(len, table["vector"].to_pylist()), default=0)
        vectors, ids = _matrix(table["vector"], width), table["vec_id"].to_numpy()
        rivals, rival_ids = vectors[~is_query], ids[~is_query]
        lists = SortedLists(rivals)
        queries, query_ids, found = vectors[is_query], ids[is_query], []
        for at in range(0, len(queries) if len(rivals) else 0, TOGETHER):
            some, some_ids = queries[at:at + TOGETHER], query_ids[at:at + TOGETHER]
            own = np.unique(rival_ids[np.isin(rival_ids, some_ids)], return_counts=True)[1].max(initial=0)
            for i, able in lists.contenders(some, k + own):
                able = able[rival_ids[able] != some_ids[i]]
                scores = rivals[able] @ some[i]
                best = np.lexsort((rival_ids[able], -scores))[:k]
                found.append((np.full(len(best), some_ids[i]), rival_ids[able][best], scores[best].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return run


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k best candidates of each query by integer inner product, ties to
    the smaller id: query_id, rank, vec_id, score.

    Both tables hold vec_id and vector (array of whole numbers; shorter ones
    count as ending in zeros). A query skips candidates with its own id.
    Repeated candidate rows are candidates of their own, a repeated query id
    counts once."""
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    across = max(1, ceil(vectors.count() / CANDIDATES))
    down = max(1, ceil(queries.count() / QUERIES))

    def cells(rows: DataFrame, own: str, parts: int, each: str, others: int, query: bool) -> DataFrame:
        return rows.select("vec_id", "vector", F.lit(query).alias("is_query"),
                           F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(each))
    grid = cells(vectors, "column", across, "row", down, False).unionByName(
        cells(queries, "row", down, "column", across, True))
    found = grid.groupBy("row", "column").applyInArrow(_best(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and the vector in whole 256ths, rounded down. Rows without an id,
    without a vector, or with a null or non-finite component are left out."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & value.isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(value, lambda x: F.floor(x * SCALE)).alias("vector")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every 50th embedding among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
