"""Incremental ingest of landed feed files into append-only bronze tables.

A file-listing stream (``binaryFile`` source selecting only path, size and
time, so file contents are not read by the listing) discovers files not seen
by earlier runs; the stream's checkpoint remembers every path taken, so a
rerun reads nothing new and a file rewritten in place is not taken again.
Each micro-batch reads its files with :mod:`strata.sources.feeds`, stores
newly discovered columns in the feed's schema record (one record per batch,
never rewritten), adds ``_ingested_at`` and adds the rows as the bronze
partition named after the batch id. A batch re-run after a crash (same id,
same files) finds its partition committed and skips it, so each file's rows
are committed exactly once.
"""

from __future__ import annotations

from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from strata.sources import storage
from strata.sources.feeds import (
    FeedSchema,
    json_pieces,
    read_csv_files,
    read_json_files,
)
from strata.sources.replacements import Replacements

FILE_PATTERNS = {"csv": "*.csv", "json": "*.json"}
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# A long backlog is taken in batches of about this size, so that no batch has to
# be held whole. Every file is taken all the same.
BATCH_BYTES = 64 << 30


class FeedIngest:
    """Ingest one feed's landing folder into its bronze table."""

    def __init__(self, spark: SparkSession, fmt: str, landing_dir: str, table_path: str,
                 checkpoint: str, base_columns: list[str], rescue_keys: list[str] | None = None,
                 max_files_per_batch: int | None = None,
                 on_batch_written: Callable[[int], None] | None = None):
        if fmt not in FILE_PATTERNS:
            raise ValueError(f"unsupported feed format {fmt!r}")
        self.spark = spark
        self.fmt = fmt
        self.landing_dir = landing_dir
        self.table_path = table_path
        self.checkpoint = checkpoint
        self.schema_dir = f"{checkpoint}/feed_columns"
        self.base_columns = list(base_columns)
        self.rescue_keys = list(rescue_keys or [])
        self.max_files_per_batch = max_files_per_batch
        self.on_batch_written = on_batch_written
        self.replacements = Replacements(spark, table_path)

    def table_schema(self) -> StructType:
        """The bronze table's schema from the feed's column record (no file
        footers are read): every feed column as text, then rescue, lineage,
        ingest time and the batch partition."""
        fields = [StructField(c, StringType()) for c in self.schema().columns]
        fields += [StructField("_rescued_data", StringType()),
                   StructField("landing_file", StringType()),
                   StructField("landed_at", TimestampType()),
                   StructField("_ingested_at", TimestampType()),
                   StructField("_batch", LongType())]
        return StructType(fields)

    def schema_history(self) -> list[tuple[int, list[str]]]:
        """(batch id, feed columns known after that batch), oldest first."""
        batches = sorted(int(n.split(".")[0]) for n in
                         storage.list_names(self.spark, self.schema_dir) if n.endswith(".txt"))
        return [(b, FeedSchema.from_text(
                    storage.read_text(self.spark, f"{self.schema_dir}/{b}.txt"),
                    self.base_columns).columns) for b in batches]

    def schema(self) -> FeedSchema:
        """The columns known so far: those of the last batch, and any that came
        with a replaced file."""
        batches = [int(n.split(".")[0]) for n in storage.list_names(self.spark, self.schema_dir)
                   if n.endswith(".txt")]
        last = [max(batches)] if max(batches, default=-1) >= 0 else []
        texts = [storage.read_text(self.spark, f"{self.schema_dir}/{b}.txt")
                 for b in last + sorted((b for b in batches if b < 0), reverse=True)]
        return FeedSchema.from_text("\n".join(texts), self.base_columns)

    def _write_batch(self, files: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in files.select("path").collect()]
        if paths:
            self._store(paths, batch_id)

    def replace(self, paths: list[str]) -> None:
        """Take in landing files again, in place of the rows they gave before. Like
        new files, they are taken in batches of about ``BATCH_BYTES``."""
        if not paths:
            return
        files = (self.spark.read.format("binaryFile").load(paths)
                 .select("_metadata.file_path", "length").orderBy("file_path").collect())
        batches, size = [[]], 0
        for f in files:
            if batches[-1] and size + f["length"] > BATCH_BYTES:
                batches.append([])
                size = 0
            batches[-1].append(f["file_path"])
            size += f["length"]
        for batch in batches:
            self._store(batch, self.replacements.begin(batch))

    def changed_files(self) -> list[str]:
        """Landing files that no longer hold the records taken from them.

        Only content counts, not times: the hashes of a file's records are summed,
        once as stored and once as parsed anew. Files that have left the landing
        folder, or never gave a row, are not looked at."""
        stored, schema = self.read(), self.schema()
        present = (self.spark.read.format("binaryFile").option("pathGlobFilter", FILE_PATTERNS[self.fmt])
                   .option("recursiveFileLookup", "true").load(self.landing_dir)
                   .select(F.col("_metadata.file_path").alias("landing_file")))
        taken = stored.select("landing_file").distinct()
        paths = [r.landing_file for r in present.join(taken, "landing_file", "left_semi").collect()]
        if not paths:
            return []
        # Fields without a value leave no trace, so a column found later changes nothing.
        record = F.to_json(F.struct(*schema.columns, "_rescued_data"))

        def digests(rows: DataFrame, name: str) -> DataFrame:
            return rows.groupBy("landing_file").agg(F.struct(
                F.count(F.lit(1)), F.sum(F.xxhash64(record).cast("decimal(20,0)"))).alias(name))
        known = self.spark.createDataFrame([(p,) for p in paths], "landing_file string")
        parsed = None
        if self.fmt == "csv":
            now = read_csv_files(self.spark, paths, schema, discover=False)
        else:
            parsed = json_pieces(self.spark, paths).persist(StorageLevel.MEMORY_AND_DISK)
            now = read_json_files(self.spark, paths, schema, discover=False, pieces=parsed)
        both = (known.join(digests(stored, "_old"), "landing_file", "left")
                .join(digests(now, "_new"), "landing_file", "left"))
        try:
            return sorted(r.landing_file for r in both.where(~F.col("_old").eqNullSafe(F.col("_new"))).collect())
        finally:
            if parsed is not None:
                parsed.unpersist()

    def _store(self, paths: list[str], batch_id: int) -> None:
        schema = self.schema()
        parsed = None
        if self.fmt == "csv":
            rows = read_csv_files(self.spark, paths, schema)
        else:
            # Column discovery and the write share one parse of the batch.
            parsed = json_pieces(self.spark, paths).persist(StorageLevel.MEMORY_AND_DISK)
            rows = read_json_files(self.spark, paths, schema, rescue=self.rescue_keys, pieces=parsed)
        storage.write_text(self.spark, f"{self.schema_dir}/{batch_id}.txt", schema.to_text())
        out = rows.withColumn("_ingested_at", F.current_timestamp())
        try:
            storage.write_partition(out, self.table_path, "_batch", batch_id)
        finally:
            if parsed is not None:
                parsed.unpersist()
        if self.on_batch_written is not None:
            self.on_batch_written(batch_id)

    def run(self) -> None:
        """Take every file landed since the last run, then stop."""
        reader = (self.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                  .option("pathGlobFilter", FILE_PATTERNS[self.fmt])
                  .option("recursiveFileLookup", "true")
                  .option("maxFileAge", "36500d"))
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        files = reader.load(self.landing_dir).select("path", "modificationTime", "length")
        query = (files.writeStream.foreachBatch(self._write_batch)
                 .option("checkpointLocation", f"{self.checkpoint}/stream")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def read(self) -> DataFrame:
        """The bronze table, with every discovered column (NULL where a file
        did not carry it) and without withdrawn rows."""
        return self.replacements.standing(storage.read_table(self.spark, self.table_path))
