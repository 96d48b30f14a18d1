import math
import random

import numpy as np

from strata.llm import top_matches as tm


def test_against_all_scores(spark, monkeypatch):
    monkeypatch.setattr(tm, "CANDIDATES", 150)
    monkeypatch.setattr(tm, "QUERIES", 7)
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(16)], 1) for i in range(600)]
    rows += [(i, rows[i % 7][1], 1) for i in range(600, 900)]  # many ties
    odd = [(900, None, 1), (950, [0.1, None] * 8, 1), (901, [math.nan] * 16, 1), (902, [math.inf] * 16, 1),
           (None, [0.5] * 16, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    vectors = tm.whole_vectors(df)
    got = tm.top_matches(vectors, vectors.where("vec_id % 50 = 0")).collect()
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v, _ in rows}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_few_candidates_and_empty_table(spark):
    df = spark.createDataFrame([(0, [1.0]), (50, [2.0]), (7, [0.5])], "vec_id long, embedding array<float>")
    vectors = tm.whole_vectors(df)
    got = tm.top_matches(vectors, vectors.where("vec_id % 50 = 0"))
    assert got.count() == 4
    assert tm.top_matches(vectors.limit(0), vectors.limit(0)).count() == 0


def test_reading_stops_early_and_keeps_the_best():
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(size=(4000, 32)) * 32)
    queries = vectors[[17, 400]] * 2 + 3
    for i, able in tm.SortedLists(vectors).contenders(queries, 5):
        assert len(able) <= 500
        assert set(np.argsort(-(vectors @ queries[i]), kind="stable")[:5]) <= set(able)
