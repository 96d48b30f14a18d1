"""Path-based, write-once table storage on any Hadoop-compatible file system.

Nothing is ever deleted or overwritten, and no write relies on a folder being
renamed in one step, which object stores can't do:

* ``publish`` writes a new numbered version of a table (``v=<n>``) in place.
  Spark adds the version's ``_SUCCESS`` file last, and readers take the highest
  version that has one, so they never see a half-written table.
* ``write_partition`` adds one partition (for example ``_batch=<n>``) once. The
  data are written in full to a hidden folder (``_staging/<id>``; readers skip
  names starting with an underscore), noted as complete, and then moved. A move
  that was cut short is finished by the next attempt, file by file, instead of
  writing the data again. Only then is the partition noted in ``_done``, and
  ``read_table`` reads no others, so it never returns part of a batch. With deterministic batch contents (a stream replays a
  batch with the same files) this makes appends exactly-once across crashes.

Small metadata (file listings, markers, schema records) goes through the
Hadoop FileSystem of the session.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(uri, size in bytes, modification time in ms) of every file below
    ``path``, recursively; empty files included. Metadata only."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return out


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file unless it exists; True when written."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def describe_table(spark: SparkSession, path: str, comment: str, layer: str) -> None:
    """Record a table's comment and quality layer beside its data, in
    ``_table.json``, the first time the table is described."""
    write_text(spark, f"{path}/_table.json",
               json.dumps({"comment": comment, "quality": layer}, ensure_ascii=False))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"the file system refused to rename {src} to {dst}")


def finish_partition(spark: SparkSession, table_path: str, column: str, value) -> bool:
    """Whether partition ``column=value`` is committed, after finishing a move
    that an earlier attempt began."""
    target = f"{table_path}/{column}={value}"
    done = f"{table_path}/_done/{column}={value}"
    if exists(spark, done):
        return True
    for attempt in list_names(spark, f"{table_path}/_staged/{column}={value}")[:1]:
        staging = f"{table_path}/_staging/{attempt}"
        if not exists(spark, target):
            _rename(spark, staging, target)
        for uri, _, _ in list_files(spark, staging):
            moved = f"{target}/{uri.rsplit('/', 1)[1]}"
            if not exists(spark, moved):
                _rename(spark, uri, moved)
        write_text(spark, done, "")
        return True
    return False


def partitions(spark: SparkSession, table_path: str) -> set[str]:
    """The committed partitions of a table, such as ``_batch=3``."""
    return set(list_names(spark, f"{table_path}/_done"))


def write_partition(df: DataFrame, table_path: str, column: str, value) -> bool:
    """Add partition ``column=value`` to a table once (see module notes).
    ``df`` must not contain ``column``. True when this call wrote the data."""
    spark = df.sparkSession
    if finish_partition(spark, table_path, column, value):
        return False
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{table_path}/_staging/{attempt}")
    write_text(spark, f"{table_path}/_staged/{column}={value}/{attempt}", "")
    return finish_partition(spark, table_path, column, value)


def _versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in list_names(spark, path):
        if name.startswith("v=") and exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def publish(df: DataFrame, table_path: str) -> int:
    """Store ``df`` as the next version of the table; returns its number.
    Numbers of attempts that failed are not used again."""
    spark = df.sparkSession
    n = max((int(v[2:]) for v in list_names(spark, table_path) if v.startswith("v=")),
            default=0) + 1
    while not write_text(spark, f"{table_path}/_claimed/{n}", ""):
        n += 1
    df.write.mode("errorifexists").parquet(f"{table_path}/v={n}")
    return n


def current_path(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the table's latest complete version (None if none)."""
    versions = _versions(spark, table_path)
    return f"{table_path}/v={versions[-1]}" if versions else None


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest published version of a table."""
    path = current_path(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"no published version of {table_path}")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The committed partitions of a table, merging their schemas."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    found = sorted(partitions(spark, path))
    if not found:
        raise FileNotFoundError(f"no committed partition of {path}")
    return reader.option("basePath", path).parquet(*[f"{path}/{name}" for name in found])
