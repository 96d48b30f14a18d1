import zlib

from pyspark.sql import functions as F

from strata.llm import sharding
from tests.llm.texts import SCHEMA, documents


def smallest_capacity(sizes, shards):
    """By trying every capacity."""
    capacity = max(sizes)
    while True:
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity
        capacity += 1


def test_shards_are_minimax_and_slots_gapless(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_BITS", 2)  # so that ranges must be split
    monkeypatch.setattr(sharding, "MORE_BITS", 3)
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sharding.shard_documents(docs, 8).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got if r.doc_id is not None) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows if i is not None)
    groups = {}
    for r in docs.select(sharding.text_key(F.col("text")).alias("key"), "text").collect():
        groups[r.key] = groups.get(r.key, 0) + len((r.text or "").encode()) + 1
    loads, slots, shard_of_text = {}, {}, {}
    for r in got:
        loads[r.shard] = loads.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert shard_of_text.setdefault((r.text_crc32, r.size), r.shard) == r.shard
    assert max(loads.values()) == smallest_capacity([groups[k] for k in sorted(groups)], 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_even_sizes_give_even_shards_and_empty_table(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    got = sharding.shard_documents(docs, 8).groupBy("shard").agg(F.sum("size").alias("s")).collect()
    sizes = [r.s for r in got]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 40
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_written_shards_hold_every_document(spark, tmp_path):
    docs = spark.createDataFrame(documents(), SCHEMA)
    sharding.write_shards(docs, f"{tmp_path}/shards", 4)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
