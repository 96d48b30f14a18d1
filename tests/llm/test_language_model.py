import math
import zlib
from collections import Counter

import numpy as np

from strata.llm import language_model as lm
from tests.llm.texts import SCHEMA, documents


def test_scores_against_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK", 700)
    monkeypatch.setattr(lm, "RANGE", 900)
    learned = []
    learn = lm.learn_weights
    monkeypatch.setattr(lm, "learn_weights", lambda *a: learned.append(learn(*a)) or learned[-1])
    rows = documents(120)
    got = lm.score_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)

    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    def held(doc_id):
        return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 5 == 1
    train = [tokens(t) for i, t, *_ in rows if not held(i)]
    single = Counter(w for t in train for w in t)
    double = Counter(p for t in train for p in zip(["start", *t], t))
    total, words, weights = sum(single.values()), len(single), learned[0]
    context = Counter(single) + Counter({"start": len(train)})
    texts = {i: t for i, t, *_ in rows}
    for r in got:
        t = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.doc_id), len(t), total)
        assert r.n_known == sum(single[w] > 0 for w in t)
        base = sum(math.log10((single[w] + 0.5) / (total + 0.5 * (words + 1))) for w in t)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        score = 0
        for before, w in zip(["start", *t], t):
            c = context[before]
            mix = weights[math.ceil(math.log2(c + 1))]
            score += math.log10(mix[0] * double[before, w] / max(c, 1) + mix[1] * single[w] / total + mix[2] / (words + 1))
        assert math.isclose(r.score, score, rel_tol=1e-9)


def test_weights_follow_the_better_estimate():
    never = lm.NEVER

    def cell(bucket, after, alone):
        return (bucket * (never + 1) + after) * (never + 1) + alone
    weights = lm.learn_weights(np.array([cell(1, never, 40), cell(9, 8, 60)]), np.array([1000, 1000]), 10**6)
    assert weights[1][1] > 0.9 and weights[9][0] > 0.9


def test_empty_table(spark):
    assert lm.score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
