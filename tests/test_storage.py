"""Table storage when a write stops part-way, also on file systems that rename
a folder by copying its files one by one."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from strata.sources import storage


def ids(df) -> list[int]:
    return sorted(r.id for r in df.select("id").collect())


def test_partition_is_completed_after_a_half_finished_move(spark, monkeypatch):
    table = f"{tempfile.mkdtemp(prefix='strata-storage-')}/t"

    def copy_one_file_then_stop(spark, src, dst):
        os.makedirs(dst)
        first = sorted(f for f in os.listdir(src) if f.startswith("part-"))[0]
        shutil.copy(f"{src}/{first}", f"{dst}/{first}")
        raise RuntimeError("stop")
    monkeypatch.setattr(storage, "_rename", copy_one_file_then_stop)
    with pytest.raises(RuntimeError):
        storage.write_partition(spark.range(0, 100, 1, 4), table, "_batch", 7)
    monkeypatch.undo()
    assert len(ids(spark.read.parquet(table))) == 25
    with pytest.raises(FileNotFoundError):  # readers of the table don't see them
        storage.read_table(spark, table)

    # The next attempt completes the stored rows and doesn't add its own.
    assert not storage.write_partition(spark.range(500, 600, 1, 4), table, "_batch", 7)
    assert ids(storage.read_table(spark, table)) == list(range(100))
    assert storage.write_partition(spark.range(100, 110), table, "_batch", 8)
    assert ids(storage.read_table(spark, table)) == list(range(110))


def test_partition_is_written_again_when_its_data_were_incomplete(spark):
    table = f"{tempfile.mkdtemp(prefix='strata-storage-')}/t"
    bad = spark.range(10).selectExpr("id", "IF(id = 9, raise_error('stop'), id) AS x")
    with pytest.raises(Exception, match="stop"):
        storage.write_partition(bad, table, "_batch", 1)
    assert storage.write_partition(spark.range(10), table, "_batch", 1)
    assert ids(spark.read.parquet(table)) == list(range(10))


def test_readers_never_see_an_incomplete_version(spark):
    table = f"{tempfile.mkdtemp(prefix='strata-storage-')}/t"
    assert storage.publish(spark.range(3), table) == 1
    bad = spark.range(10).selectExpr("id", "IF(id = 9, raise_error('stop'), id) AS x")
    with pytest.raises(Exception, match="stop"):
        storage.publish(bad, table)
    assert ids(storage.read_current(spark, table)) == [0, 1, 2]
    assert storage.publish(spark.range(5), table) > 1
    assert ids(storage.read_current(spark, table)) == [0, 1, 2, 3, 4]
