"""Language-model scores by deleted interpolation.

A word's probability mixes maximum-likelihood estimates of three orders: after
the word before it, on its own, and any word alike. How much each order counts
depends on how often the context was seen; the weights come from expectation-
maximisation over the training tokens, each held out of the counts in turn.

Counts are gathered without shuffling single tokens. Documents are packed into
blocks; a block asks once for each distinct n-gram it holds. The questions are
dealt by hash range, added up, and answered per block in the order asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import WordHashes, fold, mix, read_documents, stored

BLOCK = 1_000_000  # tokens in a block, unless one document has more
RANGE = 2_000_000  # tokens in the corpus for each hash range
END, START = np.uint64(1), np.uint64(2)  # marks the end of a text, and the place before its first word
STEPS = 8  # steps per factor of two that probabilities are rounded to when weights are learned
NEVER = 60 * STEPS

_hashes = WordHashes()


def pack(a: np.ndarray) -> bytes:
    """Compress numbers, like bytes of all of them next to each other."""
    planes = np.ascontiguousarray(a.view(np.uint8).reshape(-1, a.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, -1).T).reshape(-1).view(kind)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_BLOCKS = "block long, doc_ids array<long>, held array<boolean>, lengths array<long>, tokens binary, words binary"
_BLOCK_FIELDS = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())),
                           ("lengths", pa.list_(pa.int64())), ("tokens", pa.binary()), ("words", pa.binary())])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs documents (doc_id, held, text) into blocks of tokens."""
    number = TaskContext.get().partitionId() << 24
    docs: list[tuple] = []
    size = 0

    def block() -> pa.RecordBatch:
        words, tokens, counts = np.unique(np.concatenate([d[2] for d in docs]), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        return _batch([(number, [d[0] for d in docs], [d[1] for d in docs], [len(d[2]) for d in docs],
                        pack(place[tokens]), pack(words[order]))], _BLOCK_FIELDS)
    for b in batches:
        for doc_id, held, text in zip(*(c.to_pylist() for c in b.columns)):
            tokens = np.append(_hashes.of((text or "").encode().lower().split()), END)
            docs.append((doc_id, held, tokens))
            size += len(tokens)
            if size >= BLOCK:
                yield block()
                number, docs, size = number + 1, [], 0
    if docs:
        yield block()


def _ngrams(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a block: each token's number and that of the word before it (the
    number after the last stands for START), the word hashes, the pair hashes."""
    tokens, words = unpack(row["tokens"], np.uint32), unpack(row["words"], np.uint64)
    words = np.append(words, START)
    before = np.concatenate([[len(words) - 1], tokens[:-1]]).astype(np.uint32)
    before[np.cumsum(row["lengths"])[:-1]] = len(words) - 1
    return tokens, before, words, mix(mix(words[before]) + words[tokens])


_QUESTIONS = "size int, part long, block long, keys binary, counts binary"
_QUESTION_FIELDS = pa.schema([("size", pa.int32()), ("part", pa.int64()), ("block", pa.int64()),
                              ("keys", pa.binary()), ("counts", pa.binary())])


def _ask(parts: int):
    """A block's distinct n-grams with their training counts, by hash range."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            tokens, _, words, pairs = _ngrams(row)
            train = np.repeat(~np.array(row["held"]), row["lengths"])
            for size, grams in ((1, words[tokens]), (2, pairs)):
                keys, at = np.unique(grams, return_inverse=True)
                counts = np.bincount(at[train], minlength=len(keys)).astype(np.uint64)
                cuts = [0, *np.searchsorted(keys, edges), len(keys)]
                yield _batch([(size, part, row["block"], pack(np.diff(keys[a:b], prepend=np.uint64(0))),
                               pack(counts[a:b])) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a],
                             _QUESTION_FIELDS)
    return run


_ANSWERS = "size int, part long, block long, counts binary, distinct long, total long"


def _answer(table: pa.Table) -> pa.Table:
    """Adds up the counts of one hash range and answers each block's questions."""
    keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpack(c, np.uint64) for c in table["counts"].to_pylist()])
    totals = np.zeros(len(known), np.uint64)
    np.add.at(totals, at, counts)
    answers = np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])
    first = [1] + [0] * (len(keys) - 1)  # the range's own figures go with one answer
    return pa.table({"size": table["size"], "part": table["part"], "block": table["block"],
                     "counts": pa.array([pack(a) for a in answers], pa.binary()),
                     "distinct": pa.array([f * int((totals > 0).sum()) for f in first], pa.int64()),
                     "total": pa.array([f * int(totals.sum()) for f in first], pa.int64())})


def _steps(p: np.ndarray) -> np.ndarray:
    """Probabilities as rounded steps down from 1; NEVER for 0."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.round(-np.log2(p) * STEPS), NEVER).astype(np.int64)


def _bucket(context: np.ndarray) -> np.ndarray:
    """Bucket of a context by the times it was seen: 0, 1, 2-3, 4-7, ..."""
    return np.ceil(np.log2(context + 1.0)).astype(np.int64)


_COUNTED = ("doc_ids array<long>, held array<boolean>, lengths array<long>, "
            "tokens binary, words binary, pairs binary, cells array<long>, times array<long>")


def _attach(documents: int, total: int):
    """Joins a block with its answers: training counts of each of its words
    and of each token's pair, and how often each combination of bucket and
    rounded probabilities occurs among its training tokens, each held out."""
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        tokens, before, words, pairs = _ngrams(row)
        got = sorted(answers.select(["size", "part", "counts"]).to_pylist(), key=lambda r: (r["size"], r["part"]))
        single, double = (np.concatenate([unpack(r["counts"], np.uint64) for r in got if r["size"] == n]) for n in (1, 2))
        asked = np.unique(words[:-1], return_inverse=True)[1]
        single = np.append(single[asked], np.uint64(documents))
        double = double[np.unique(pairs, return_inverse=True)[1]]
        train = np.repeat(~np.array(row["held"]), row["lengths"])
        context = single[before][train].astype(float)
        after = (double[train] - 1.0) / np.maximum(context - 1.0, 1.0)
        alone = (single[tokens][train] - 1.0) / max(total - 1.0, 1.0)
        cells, times = np.unique((_bucket(context - 1) * (NEVER + 1) + _steps(after)) * (NEVER + 1) + _steps(alone),
                                 return_counts=True)
        return pa.table({"doc_ids": block["doc_ids"], "held": block["held"], "lengths": block["lengths"],
                         "tokens": block["tokens"], "words": [pack(single)], "pairs": [pack(double)],
                         "cells": pa.array([cells], pa.list_(pa.int64())),
                         "times": pa.array([times], pa.list_(pa.int64()))})
    return run


def learn_weights(cells: np.ndarray, times: np.ndarray, words: int, rounds: int = 200) -> np.ndarray:
    """Mixture weights by context bucket (rows) and order (pair, word, any),
    by expectation-maximisation. A bucket without tokens gets even weights."""
    rest, alone = np.divmod(cells, NEVER + 1)
    bucket, after = np.divmod(rest, NEVER + 1)
    p = np.column_stack([np.where(s == NEVER, 0, 2.0 ** (-s / STEPS)) for s in (after, alone)]
                        + [np.full(len(cells), 1 / (words + 1))])
    weights = np.full((66, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[bucket] * p
        share *= (times / share.sum(axis=1))[:, None]
        new = np.column_stack([np.bincount(bucket, s, 66) for s in share.T]) + 1e-3
        weights = new / new.sum(axis=1, keepdims=True)
    return weights


_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score(weights: np.ndarray, words: int, total: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            tokens, single, double = (unpack(row[c], t) for c, t in
                                      (("tokens", np.uint32), ("words", np.uint64), ("pairs", np.uint64)))
            starts = np.concatenate([[0], np.cumsum(row["lengths"])[:-1]])
            before = np.concatenate([[0], tokens[:-1]]).astype(np.int64)
            before[starts] = len(single) - 1
            context, own = single[before].astype(float), single[tokens].astype(float)
            w = weights[_bucket(context)]
            p = w[:, 0] * double / np.maximum(context, 1) + w[:, 1] * own / max(total, 1) + w[:, 2] / (words + 1)
            sums = [np.add.reduceat(x, starts) for x in
                    ((own > 0).astype(np.int64), np.log10((own + 0.5) / (total + 0.5 * (words + 1))), np.log10(p))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held"], pa.bool_()),
                 pa.array(row["lengths"], pa.int64()), pa.array(sums[0]),
                 pa.array(np.full(len(starts), total, np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                [f.split()[0] for f in _SCORES.split(", ")])
    return run


def score_documents(docs: DataFrame, held_out_fold: int = 1) -> DataFrame:
    """Score every document with a model learned from those outside the fold.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (tokens
    met in training), train_tokens, base_score (log10 probability under
    smoothed word counts) and score (under the mixed model). Null texts count
    as empty: one end token. Repeated rows are kept and counted."""
    blocks = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                (fold(F.col("doc_id")) == held_out_fold).alias("held"), "text")
                    .mapInArrow(_blocks, _BLOCKS), "language_model")
    both = F.arrays_zip("held", "lengths")
    size = blocks.select(F.inline(both)).agg(F.sum("lengths"), F.count_if(~F.col("held"))).first()
    parts = max(1, -(-(size[0] or 0) // RANGE))
    answers = stored(blocks.mapInArrow(_ask(parts), _QUESTIONS).groupBy("size", "part")
                     .applyInArrow(_answer, _ANSWERS), "language_model")
    words, total = answers.where("size = 1").agg(F.sum("distinct"), F.sum("total")).first()
    words, total = words or 0, total or 0
    counted = stored(blocks.groupBy("block").cogroup(answers.groupBy("block"))
                     .applyInArrow(_attach(size[1], total), _COUNTED), "language_model")
    cells = (counted.select(F.inline(F.arrays_zip("cells", "times"))).groupBy("cells")
             .agg(F.sum("times").alias("times")).toArrow())
    weights = learn_weights(cells["cells"].to_numpy(), cells["times"].to_numpy(), words)
    return counted.drop("cells", "times").mapInArrow(_score(weights, words, total), _SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; fold 1 is held out from training."""
    return score_documents(read_documents(spark, folder))
