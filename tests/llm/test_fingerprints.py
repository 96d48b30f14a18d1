import random
from collections import Counter
from hashlib import sha256

import numpy as np

from strata.llm import fingerprints as fp
from tests.llm.texts import SCHEMA, documents


def shingles(text):
    words = text.lower().encode().split()
    return {b" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_edited_texts_follow_descending_ids(spark):
    rows = documents()
    got = fp.fingerprint_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    order = sorted(rows, key=lambda r: (-(-1 if r[0] is None else r[0]), r[1] or ""))
    want = []
    for row, following in zip(order, order[1:] + order[:1]):
        text, new = row[1] or "", following[1] or ""
        m = len(text) // 3
        edited = text[:len(text) - m] + new[:m]
        want.append((str(row[0]), len(text), sha256(edited.encode()).hexdigest()))
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in got) == sorted(want)
    prints = {}
    for r in got:
        text = next(t or "" for i, t, *_ in rows if i == r.doc_id)
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint


def test_a_far_off_id_leaves_runs_even(spark):
    ids = [*range(5000), 2**62, 2**62 + 1, -2**62]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    rows = fp.with_next(docs).collect()
    sizes = Counter(r.run for r in rows)
    assert max(sizes.values()) < 3 * len(ids) / len(sizes)
    assert sorted(r.doc_id for r in rows if not r.guest) == sorted(ids)
    following = {}
    for r, after in zip(rows, rows[1:]):
        if r.run == after.run and not r.guest:
            following[r.doc_id] = after.doc_id
    ids.sort(reverse=True)
    assert following == dict(zip(ids, ids[1:] + ids[:1]))


def test_no_ids_at_all(spark):
    docs = spark.createDataFrame([(None, "b c"), (None, "a"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_chars for r in fp.fingerprint_documents(docs).collect()) == [0, 1, 3]


def test_one_document_and_none(spark):
    docs = spark.createDataFrame(documents()[:1], SCHEMA)
    (row,) = fp.fingerprint_documents(docs).collect()
    assert row.near_next == 1.0
    assert fp.fingerprint_documents(docs.limit(0)).count() == 0


def test_estimates_and_merging(monkeypatch):
    draw = random.Random(2)
    words = [f"w{draw.randint(0, 10**6)}" for _ in range(6000)]
    a, b = " ".join(words[:4000]), " ".join(words[1000:])
    x, y = shingles(a), shingles(b)
    one, two = fp.sketch(a), fp.sketch(b)
    assert abs(fp.resemblance(one, two) - len(x & y) / len(x | y)) < 0.13
    assert abs(fp.containment(one, two) - len(x & y) / len(x)) < 0.2
    assert abs(fp.distinct(one) / len(x) - 1) < 0.3
    monkeypatch.setattr(fp, "PART", 500)
    assert np.array_equal(fp.sketch(a), one)  # sketched part by part
    short = fp.sketch("one two")
    assert fp.distinct(short) == 1 and fp.resemblance(short, short) == 1 and len(fp.sketch(" ")) == 0
