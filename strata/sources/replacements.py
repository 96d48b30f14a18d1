"""Landing files taken in anew in place of an earlier version.

Tables are only ever added to. When a landing file turns out bad and is put right,
its corrected rows are added as a partition of their own and a small record
names the file. From then on readers leave out the file's rows from all other
partitions, in the same step in which the new ones appear. Files put right at the
same time share a partition and a record.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import storage


class Replacements:
    """The replaced files of one bronze table. The n-th replacement is stored as
    batch -n, so it never meets a batch of the ingest stream."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.table_path = table_path
        self.path = f"{table_path}/_replaced"

    def _records(self) -> dict[int, list[str]]:
        numbers = sorted(int(n.split(".")[0]) for n in storage.list_names(self.spark, self.path))
        notes = {n: json.loads(storage.read_text(self.spark, f"{self.path}/{n}.json")) for n in numbers}
        # Notes of single files, as lakes may hold from before, name a "file".
        return {n: note["files"] if "files" in note else [note["file"]] for n, note in notes.items()}

    def begin(self, files: list[str]) -> int:
        """Batch for the new rows of ``files``: that of an attempt at the same files
        which was cut short, or the next one."""
        records, done = self._records(), storage.partitions(self.spark, self.table_path)
        for n, earlier in records.items():
            if earlier == files and f"_batch={-n}" not in done:
                return -n
        n = max(records, default=0) + 1
        storage.write_text(self.spark, f"{self.path}/{n}.json", json.dumps({"files": files}))
        return -n

    def current(self) -> dict[str, int]:
        """The batch that holds the rows of each replaced file."""
        done = storage.partitions(self.spark, self.table_path)
        return {file: -n for n, files in self._records().items() if f"_batch={-n}" in done for file in files}

    def standing(self, rows: DataFrame, batch: str = "_batch") -> DataFrame:
        """``rows`` without those of an earlier version of a replaced file. They
        name their ``landing_file`` and, in ``batch``, their bronze batch."""
        current = list(self.current().items())
        if not current:
            return rows
        kept = self.spark.createDataFrame(current, "landing_file string, _kept long")
        return (rows.join(F.broadcast(kept), "landing_file", "left")
                .where(F.coalesce(F.col("_kept") == F.col(batch), F.lit(True))).select(*rows.columns))
