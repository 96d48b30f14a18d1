import random

import xxhash

from strata.llm import near_duplicates as nd
from tests.llm.texts import SCHEMA, documents


def plain_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, radius):
    """Smallest member reachable, by comparing all pairs."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_documents_against_all_pairs(spark):
    rows = documents()
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    ids = sorted(i for i in prints if i is not None)
    root = plain_components([prints[i] for i in ids], 4)
    want = {i: ids[r] for i, r in zip(ids, root)}
    for r in got:
        assert r.print % (1 << 64) == prints[r.doc_id]
        assert r.component_id == want.get(r.doc_id)


def test_links_join_chains_in_small_and_split_shards(spark):
    draw = random.Random(3)
    prints = []
    for _ in range(30):  # chains whose ends are far apart
        value = draw.getrandbits(64)
        for _ in range(draw.randint(1, 12)):
            prints.append(value)
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                value ^= 1 << bit
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = plain_components(prints, 4)
    for tree_size in (1000, 3):
        df = spark.createDataFrame([(p,) for p in signed], "print long")
        roots = {r.node: r.root for r in nd.components(nd.link_prints(df, 4, tree_size)).collect()}
        got = {}
        for p, w in zip(signed, want):
            assert got.setdefault(roots.get(p, p), w) == w
        assert len(got) == len(set(want))


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 9 in ids and not {12, 15} & set(ids)
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_a_repeated_or_missing_id_loses_no_text(spark):
    copy, own, other = "one text that is there twice", "quite another text of its own", "a third one without id"
    rows = [(1, copy), (2, copy), (2, own), (2, own), (None, other), (None, other), (None, copy)]
    kept = nd.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, copy), (2, own), (None, other)], key=str)
