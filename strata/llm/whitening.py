"""Whitening of embeddings by shifted Cholesky QR.

The centred rows are never gathered. Every pass over the table sums their small
Gram matrix, whose Cholesky factor then makes the rows more nearly orthogonal by
a triangular solve on each; the first factor is shifted, so that it exists even
for nearly dependent dimensions. The product of the factors is the R of a QR
decomposition, and its singular vectors are the whitening components, as exact
as if the whole table had been decomposed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PASSES = 5  # three are enough for all but dependent dimensions
ORTHOGONAL = 1e-11
NO_VARIANCE = 1e-13  # share of the variance under which a component is rounding noise
LARGEST = 2.0**63

STEPS = 1024
OFFSET = 100_000


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and the vector in whole steps: floor(1024 * c) + 100000 for every
    component c. Rows whose vector is null, or holds a null or non-finite
    component, are left out; null ids stay."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(value.isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(value, lambda x: F.floor(x * STEPS) + OFFSET).alias("vector")))


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, width)


def solve(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The rows times the inverse of an upper triangular matrix."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


@dataclass
class Centre:
    """Number and exact sum of the vectors. ``spread`` gives n times a row's
    distance from the mean, in whole numbers."""

    n: int
    sums: np.ndarray

    def spread(self, vectors: np.ndarray) -> np.ndarray:
        return self.n * vectors - self.sums

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        return self.spread(vectors) / self.n


def _totals(table: DataFrame, per_batch: Callable[[pa.RecordBatch], np.ndarray], cells: int, kind: str) -> np.ndarray:
    """Sum of an array over all batches, added up by Spark cell by cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(per_batch(b) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(cells), pa.int32()), pa.array(total.ravel())],
                                             ["cell", "value"])
    out = np.zeros(cells, np.int64 if kind == "long" else float)
    for cell, value in table.mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value
    return out


def _gram(table: DataFrame, width: int, size: int, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def one(batch: pa.RecordBatch) -> np.ndarray:
        rows = rows_of(_rows(batch, width))
        return rows.T @ rows
    return _totals(table, one, size * size, "double").reshape(size, size)


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular factor of gram + shift; the shift grows until one exists."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(shift * 100, np.finfo(float).eps * np.trace(gram), np.finfo(float).tiny)


def components(table: DataFrame, centre: Centre) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the vectors' covariance, falling, and its eigenvectors as
    rows."""
    width = len(centre.sums)
    factors: list[np.ndarray] = []
    whole = np.eye(width)
    for _ in range(PASSES):
        def orthogonal(vectors: np.ndarray, done=tuple(factors)) -> np.ndarray:
            rows = centre.rows(vectors)
            for upper in done:
                rows = solve(rows, upper)
            return rows
        gram = _gram(table, width, width, orthogonal)
        if np.abs(gram - np.eye(width)).max(initial=0) < ORTHOGONAL:
            break
        if len(factors) == PASSES - 1:
            break
        rounding = 11 * width * (width + 1) * np.finfo(float).eps
        upper = cholesky(gram, 0.0 if factors else rounding * np.trace(gram) + np.finfo(float).tiny)
        factors.append(upper)
        whole = upper @ whole
    # What the rows still lack in orthogonality belongs to the last factor.
    values, vectors = np.linalg.eigh(gram)
    rest = np.sqrt(np.maximum(values, 0))[:, None] * vectors.T
    _, singular, axes = np.linalg.svd(rest @ whole)
    return singular**2 / centre.n, axes


def whiten(vectors: DataFrame, most: int = 8) -> DataFrame:
    """The vectors along their ``most`` strongest components, each scaled to
    variance 1: vec_id, component (from 1), n, deviation, whitened, explained,
    identity_error.

    ``vectors`` holds vec_id and vector (array of whole numbers). deviation is
    the exact sum of squares of n times the distance from the mean, null beyond
    64 bits. explained is the component's share of all variance. identity_error
    is how far the covariance of the result is from the identity.

    Components without any variance are left out, so equal vectors, a single one
    or an empty table give no rows. Only vectors of the commonest length (of
    equally common ones the longest) take part. Null ids and repeated rows are
    kept."""
    spark = vectors.sparkSession
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    common = (vectors.groupBy(F.size("vector").alias("width")).count()
              .orderBy(F.desc("count"), F.desc("width")).first())
    if common is None or common["width"] == 0:
        return spark.createDataFrame([], schema)
    width, n = common
    table = vectors.where(F.size("vector") == width)
    centre = Centre(n, _totals(table, lambda b: _rows(b, width).sum(axis=0), width, "long"))
    values, axes = components(table, centre)
    total = values.sum()
    kept = min(most, int((values > NO_VARIANCE * total).sum()))
    if not kept:
        return spark.createDataFrame([], schema)
    explained = values[:kept] / total
    weights = axes[:kept].T / np.sqrt(values[:kept])

    def white(vectors: np.ndarray) -> np.ndarray:
        return centre.rows(vectors) @ weights
    covariance = _gram(table, width, kept, white) / n
    error = float(np.abs(covariance - np.eye(kept)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch, width)
            spread = centre.spread(rows)
            fits = (spread.astype(float)**2).sum(axis=1) < LARGEST * (1 - 1e-9)
            deviation = pa.array((spread * spread).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(rows)), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(len(each), n)), deviation.take(each), pa.array(white(rows).ravel()),
                 pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(each), error))],
                [part.split()[0] for part in schema.split(", ")])
    return table.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight strongest components, whitened."""
    return whiten(whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
