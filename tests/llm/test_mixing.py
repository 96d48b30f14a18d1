import re

from pyspark.sql import functions as F

from strata.llm import mixing
from tests.llm.texts import SCHEMA, documents


def test_targets():
    assert mixing.target_words([100, 100, 100], [5, 2, 1], 240, 2) == [150, 60, 30]
    assert mixing.target_words([10, 100, 100], [5, 2, 1], 240, 2) == [20, 2 / 3 * 220, 1 / 3 * 220]
    assert mixing.target_words([10, 0], [5, 2], 30, 2) == [20, 0]
    assert mixing.target_words([], [], 0, 2) == []


def test_taken_words_meet_targets(spark):
    rows = documents(400)
    got = mixing.mixed_words(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    sums = {}
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        words, taken = sums.get((r.source_size, r.target), (0, 0))
        sums[r.source_size, r.target] = words + r.size, taken + r.taken
    assert len(sums) == 4
    for (source_size, target), (words, taken) in sums.items():
        assert words == source_size and abs(taken - target) <= 0.01 * target + 5
    again = mixing.mixed_words(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mix_repeats_documents_in_even_order(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"),
                                    F.when(F.col("id") % 3 == 0, "x").when(F.col("id") % 3 == 1, "y").alias("source"),
                                    F.lit(1).alias("slot"))
    got = mixing.mix_documents(docs, share=1.0)
    assert got.columns == docs.columns
    rows = got.collect()
    n = {s: sum(r.source == s for r in rows) for s in ("x", "y", None)}
    assert abs(n["x"] - 1875) < 20 and abs(n["y"] - 750) < 20 and abs(n[None] - 375) < 20
    assert abs(sum(r.source == "x" for r in rows[:300]) - 187) < 15  # every stretch is mixed alike
    assert mixing.mixed_words(docs.limit(0)).count() == 0 and mixing.mix_documents(docs.limit(0)).count() == 0


def test_small_sources_get_their_target(spark):
    sources = [*[f"large{i:02}" for i in range(20)], "small"]
    docs = spark.createDataFrame([(i * 1000 + n, "a b c d e " * (1 if s == "small" else 200), s)
                                  for i, s in enumerate(sources) for n in range(3 if s == "small" else 40)],
                                 "doc_id long, text string, source string")
    got = mixing.mixed_words(docs, slots=256).groupBy("source_size", "target").agg(
        F.sum("taken").alias("taken"), F.count_distinct(F.floor(F.col("doc_id") / 1000)).alias("sources")).collect()
    assert {r.taken for r in got if r.source_size == 15} == {30}
    assert all(abs(r.taken - r.sources * r.target) <= r.sources / 2 for r in got)
    mixed = [r.source for r in mixing.mix_documents(docs, slots=256).collect()]
    places = [i / len(mixed) for i, s in enumerate(mixed) if s == "small"]
    assert len(places) == 6 and places[0] < 0.4 and places[-1] > 0.6  # spread over the mix
