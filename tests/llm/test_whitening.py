import math
import random
from fractions import Fraction

import numpy as np
import pytest

from strata.llm.whitening import OFFSET, STEPS, cholesky, solve, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def embeddings(n=400, width=12, seed=2):
    """Correlated vectors, one dimension nearly the sum of two others, repeated
    and unusable rows."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        v = [draw.gauss(0, 3 / (j + 1)) for j in range(width - 1)]
        rows.append((i, [*v, v[0] + v[1] + draw.gauss(0, 0.002)], "x"))
    rows += [rows[5], rows[5], (None, rows[6][1], "x")]
    odd = [(900, None, "x"), (901, [0.1, None] * (width // 2), "x"), (902, [math.nan] * width, "x"),
           (903, [-math.inf] * width, "x")]
    return rows, odd


def test_against_exact_covariance(spark, tmp_path):
    rows, odd = embeddings()
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    x = [[math.floor(STEPS * float(np.float32(c))) + OFFSET for c in v] for _, v, _ in rows]
    n, width = len(x), len(x[0])
    sums = [sum(column) for column in zip(*x)]
    spread = [[n * c - s for c, s in zip(v, sums)] for v in x]
    exact = [[float(Fraction(sum(r[i] * r[j] for r in spread), n**3)) for j in range(width)] for i in range(width)]
    values, axes = np.linalg.eigh(np.array(exact))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == n * 8 and {r.n for r in got} == {n}
    expected = {}
    for (vec_id, _, _), r in zip(rows, spread):
        expected.setdefault(vec_id, (sum(c * c for c in r), np.array(r) / n @ axes[:, :8] / np.sqrt(values[:8])))
    signs = {}
    for r in got:
        deviation, white = expected[r.vec_id]
        assert r.deviation == deviation
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        want = white[r.component - 1]
        sign = signs.setdefault(r.component, math.copysign(1, want * r.whitened)) if abs(want) > 1e-3 else None
        assert r.whitened == pytest.approx(want * (sign or signs.get(r.component, 1)), abs=1e-6) or sign is None
        assert r.identity_error < 1e-9


def test_dependent_and_constant_dimensions(spark):
    draw = random.Random(4)
    rows = []
    for i in range(50):
        a, b = draw.randint(-500, 500), draw.randint(-500, 500)
        rows.append((i, [a, b, 7, a + b, a]))
    got = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()
    assert {r.component for r in got} == {1, 2} and len(got) == 100
    assert sum({r.component: r.explained for r in got}.values()) == pytest.approx(1)
    assert max(r.identity_error for r in got) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])], [(1, [])]])
def test_nothing_to_whiten(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).count() == 0


def test_other_lengths_take_no_part_and_large_sums_have_no_deviation(spark):
    rows = [(1, [1, 0]), (2, [0, 1]), (3, [5, 5]), (4, [1, 2, 3]), (5, [2**31, 2**32])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()
    assert {r.vec_id for r in got} == {1, 2, 3, 5}
    assert {r.deviation for r in got if r.vec_id == 5} == {None}


def test_triangular_solve():
    draw = np.random.default_rng(0)
    rows = draw.normal(size=(100, 6))
    upper = cholesky(rows.T @ rows, 0.0)
    q = solve(rows, upper)
    assert np.allclose(q.T @ q, np.eye(6)) and np.allclose(q @ upper, rows)
