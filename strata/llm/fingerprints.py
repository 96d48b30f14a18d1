"""Document fingerprints: bottom-k sketches of word shingles.

A sketch keeps the k smallest distinct hashes of a text's shingles. Sketches of
parts merge into that of the whole, and two of them estimate resemblance,
containment and the number of distinct shingles.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import WordHashes, mix, read_documents

SHINGLE = 5
KEPT = 128
PART = 1 << 20  # words sketched at a time

_hashes = WordHashes()
_STEP = np.uint64(0x9E3779B97F4A7C15)


def merge(*sketches: np.ndarray) -> np.ndarray:
    """Sketch of the shingles of all the given sketches together."""
    return np.unique(np.concatenate(sketches))[:KEPT]


def _smallest(hashes: np.ndarray) -> np.ndarray:
    if len(hashes) > 8 * KEPT:
        few = np.unique(np.partition(hashes, 4 * KEPT)[:4 * KEPT])
        if len(few) >= KEPT:
            return few[:KEPT]
    return np.unique(hashes)[:KEPT]


def sketch(text: str | None) -> np.ndarray:
    """Bottom-k sketch of a text in lower case. Fewer words than a shingle
    make one shingle of their own; no words make an empty sketch."""
    words = (text or "").lower().encode().split()
    out = np.zeros(0, np.uint64)
    for at in range(0, max(1, len(words) - SHINGLE + 1) if words else 0, PART):
        h = _hashes.of(words[at:at + PART + SHINGLE - 1])
        n = min(SHINGLE, len(h))
        rolled = np.zeros(len(h) - n + 1, np.uint64)
        for i in range(n):
            rolled = mix(rolled * _STEP + h[i:len(h) - n + 1 + i])
        out = merge(out, _smallest(rolled)) if at else _smallest(rolled)
    return out


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the distinct shingles of both that both have (1 for
    two empty sketches)."""
    both = merge(a, b)
    return float(np.isin(np.intersect1d(a, b), both).sum() / len(both)) if len(both) else 1.0


def distinct(a: np.ndarray) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < KEPT else (KEPT - 1) / (float(a[-1]) / 2.0 ** 64)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's distinct shingles that b has too."""
    return min(1.0, resemblance(a, b) * distinct(merge(a, b)) / distinct(a)) if len(a) else 1.0


def as_text(a: np.ndarray) -> str:
    return b64encode(a.astype(">u8").tobytes()).decode()


def with_next(docs: DataFrame) -> DataFrame:
    """Documents laid out so that each is followed by the next in descending
    id order: columns run, guest, doc_id, text, sorted by run, guest and place.

    Quantiles of the ids cut them into runs of near-equal row counts, however the
    ids are spread. The first document of a run is also sent, as a guest, to the end
    of the run above it, so the text is shuffled once and no task sees more than its
    runs. Null ids come last, in the lowest run; repeated ids follow the order of
    their texts."""
    wanted = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / wanted for i in range(1, wanted)] or [0.5]
    inner, last = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * wanted)), F.max("doc_id")).first()
    tops = np.unique(np.array([*(inner or []), 0 if last is None else last], np.int64))  # a run's highest id

    # The number of tops below an id, looked up in blocks: first the block, then the place in it.
    step = isqrt(len(tops)) + 1
    blocks = [tops[i:i + step].tolist() for i in range(0, len(tops), step)]
    doc_id = F.coalesce("doc_id", F.lit(int(tops[0])))

    def below(highest: Column) -> Column:
        return F.size(F.filter(highest, lambda top: top < doc_id))
    block = below(F.lit([b[-1] for b in blocks]))
    run = block * step + below(F.get(F.lit(blocks), block))
    own = F.struct("run", F.lit(0).alias("guest"))
    above = F.struct(((F.col("run") + 1) % len(tops)).alias("run"), F.lit(1).alias("guest"))
    is_top = F.col("doc_id").isin(tops.tolist()) if last is not None else F.lit(True)
    return (docs.select("doc_id", "text", run.alias("run"))
            .select("doc_id", "text", F.inline(F.when(is_top, F.array(own, above)).otherwise(F.array(own))))
            .repartition("run").sortWithinPartitions("run", "guest", F.desc_nulls_last("doc_id"), "text")
            .select("run", "guest", "doc_id", "text"))


def _edited(text: str, following: str) -> str:
    changed = len(text) // 3
    return text[:len(text) - changed] + following[:changed]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    run, doc_id, text, own = None, None, None, None  # the document waiting for its next one
    for b in batches:
        rows = []
        for new_run, guest, new_id, new in zip(*(c.to_pylist() for c in b.columns)):
            if guest and text is None:
                continue  # a repeated id's other rows
            new = new or ""
            new_own = sketch(new)
            if text is not None and new_run == run:
                edited = _edited(text, new)
                other = sketch(edited)
                rows.append((doc_id, len(text), sha256(edited.encode()).hexdigest(), as_text(own),
                             as_text(other), resemblance(own, other), resemblance(own, new_own)))
            run, doc_id, text, own = new_run, new_id, None if guest else new, new_own
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Sketch of every document and of an edited copy, whose last third is
    replaced by the beginning of the next document in descending id order
    (after the last: the first), with how alike the sketches find the document
    and its edited copy, and the document and the next one.

    Null texts count as empty; two empty texts are alike. Repeated rows count
    as documents of their own."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_next(rows).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_documents(read_documents(spark, folder))
