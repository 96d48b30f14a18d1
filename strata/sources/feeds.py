"""Readers for landed feed files: CSV bound by each file's own header and
JSON arrays of flat records, with rescue of content that fits no column.

Every field is kept as delivered text. Lineage comes from the file metadata
Spark exposes per row: ``landing_file`` (the file path) and ``landed_at``
(its modification time).

CSV: with a fixed schema Spark binds fields by position, so a file whose
header lists the columns in another order would silently shift values. The
reader therefore takes each file's header (its first line, read by one small
task per group of files) and reads the files of each distinct header layout
with that layout as schema, then aligns every layout to the feed's columns
by name. Rows with more or fewer fields than the header keep the fields that
fit and put the whole line in ``_rescued_data``.

JSON: files hold flat objects in any layout: pretty-printed, all on one line or
one to a line. They are read up to each closing brace, so a file of any size is
split across tasks, and every record is parsed alone. A record begins at a brace
followed by a key and a colon, which no valid text can contain unescaped, so a
record that was cut off ends where the next one begins and never hides it; it is
rescued whole. The few records with a closing brace inside a text are put
together again. Every key becomes a column with its first record, except those
the feed is told to rescue; these go to ``_rescued_data`` as a JSON object.
Values are kept as delivered, bare numbers included.
"""

from __future__ import annotations

import csv
import io
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LINEAGE_COLUMNS = ["landing_file", "landed_at"]


def _lineage() -> list[Column]:
    return [F.col("_metadata.file_path").alias("landing_file"),
            F.col("_metadata.file_modification_time").alias("landed_at")]


# -------------------------------------------------------------------- headers

def _open_binary(path: str):
    """Open a file URI for reading inside a task (local, HDFS or object store)."""
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return open(local, "rb", buffering=0)
    import pyarrow.fs as pafs
    uri = path.replace("s3a://", "s3://", 1)
    fs, rel = pafs.FileSystem.from_uri(uri)
    return fs.open_input_stream(rel)


def _first_line_batches(batches):
    for pdf in batches:
        heads = []
        for p in pdf["path"]:
            with _open_binary(p) as fh:
                line = io.BufferedReader(fh).readline().rstrip(b"\r\n").decode("utf-8")
            heads.append(line.lstrip("\ufeff"))
        yield pd.DataFrame({"path": pdf["path"], "header": heads})


def first_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, header): the first line of each file, read in parallel tasks
    that each open only the start of their files."""
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    files = files.repartition(max(1, min(len(paths), spark.sparkContext.defaultParallelism)))
    return files.mapInPandas(_first_line_batches, "path string, header string")


def parse_header(line: str) -> list[str]:
    """Column names of a CSV header line."""
    return next(csv.reader(io.StringIO(line)), [])


# ---------------------------------------------------------------- schema memory

@dataclass
class FeedSchema:
    """The columns a feed has shown so far, in order of discovery.

    Columns are only ever added. A name that differs from a known column
    only by case is not a new column; its values are rescued. ``delivered`` leaves
    out columns that are known from the start but were in no file yet."""

    columns: list[str] = field(default_factory=list)
    delivered: list[str] = field(default_factory=list)

    def known(self, name: str) -> bool:
        return name in self.columns

    def clashes(self, name: str) -> bool:
        return name not in self.columns and name.lower() in {c.lower() for c in self.columns}

    def add(self, names: list[str]) -> list[str]:
        added = []
        for n in names:
            if n and not self.known(n) and not self.clashes(n) and not n.startswith("_"):
                self.columns.append(n)
                added.append(n)
            if self.known(n) and n not in self.delivered:
                self.delivered.append(n)
        return added

    def to_text(self) -> str:
        return "\n".join(self.delivered)

    @classmethod
    def from_text(cls, text: str | None, base: list[str]) -> "FeedSchema":
        s = cls(list(base))
        if text:
            s.add([ln for ln in text.splitlines() if ln])
        return s


def _rescue(parts: list[tuple[str, Column]]) -> Column:
    """JSON object of the non-null rescued parts plus the file path; NULL when
    nothing was rescued."""
    if not parts:
        return F.lit(None).cast("string")
    m = F.map_filter(F.create_map(*[x for k, v in parts for x in (F.lit(k), v)]),
                     lambda k, v: v.isNotNull())
    with_path = F.map_concat(m, F.create_map(F.lit("_file_path"),
                                             F.col("_metadata.file_path")))
    return F.when(F.size(m) > 0, F.to_json(with_path))


# ------------------------------------------------------------------------ CSV

def read_csv_files(spark: SparkSession, paths: list[str], schema: FeedSchema,
                   discover: bool = True) -> DataFrame:
    """Read CSV files, each by its own header, aligned to ``schema``.

    With ``discover``, header names not yet known are added to ``schema``
    (the caller stores it); otherwise they are rescued."""
    layouts: dict[tuple[str, ...], list[str]] = {}
    for r in first_lines(spark, paths).collect():
        layouts.setdefault(tuple(parse_header(r.header)), []).append(r.path)
    if discover:
        for cols in layouts:
            schema.add(list(cols))
    parts = []
    for cols, files in layouts.items():
        read_names = [f"_f{i}" for i in range(len(cols))]
        st = StructType([StructField(n, StringType()) for n in read_names]
                        + [StructField("_corrupt", StringType())])
        df = (spark.read.schema(st).option("header", True).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", "_corrupt").option("multiLine", False)
              .option("escape", '"')
              .csv(files))
        first = {c: i for i, c in reversed(list(enumerate(cols)))}
        by_name = {c: F.col(read_names[i]) for c, i in first.items() if schema.known(c)}
        # A name the header repeats is rescued under its position.
        rescued = [(c if first[c] == i else f"{c} ({i + 1})", F.col(read_names[i]))
                   for i, c in enumerate(cols) if not schema.known(c) or first[c] != i]
        rescued.append(("_line", F.col("_corrupt")))
        parts.append(df.select(
            *[by_name.get(c, F.lit(None).cast("string")).alias(c) for c in schema.columns],
            _rescue(rescued).alias("_rescued_data"), *_lineage()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# ----------------------------------------------------------------------- JSON

# The place before a record: a brace, a key and a colon. After a colon, a brace
# opens a value instead.
_KEY = r'\{\s*"(?:[^"\\]|\\.){0,255}"\s*:'
_RECORD_START = rf"(?<!:\s{{0,9}})(?={_KEY})"
# Array punctuation around records.
_BETWEEN = r"^[\s,\[\]]*$"
_LEAD = r"^[\s,\[\]]+"
_PUNCTUATION = " \t\n\v\f\r,[]"
_TRAIL = r"[\s,\[\]]+$"
# A key and its bare number. Quotes inside a text are escaped, so this never
# matches there.
_BARE_NUMBER = r"""([{,]\s*"[^"\\]*"\s*:\s*)(-?[0-9][0-9.eE+-]*)(?=\s*[,}])"""


def _parse_record(body: Column) -> Column:
    """The record of a JSON text that lacks its closing brace, numbers kept as
    written; NULL if it is broken."""
    whole = F.concat(F.ltrim(body, F.lit(_PUNCTUATION)), F.lit("}"))
    quoted = F.when(whole.rlike(r":\s*[-0-9]"), F.regexp_replace(whole, _BARE_NUMBER, '$1"$2"')).otherwise(whole)
    return F.from_json(quoted, "map<string,string>")


def json_pieces(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The files' texts up to each closing brace, with the record that ends there.

    ``_head`` is what precedes the first record start of a piece, ``_cut`` holds
    records that another one follows without a closing brace, ``_last`` the text
    of the last one and ``record`` its fields. Of a piece that is one sound record,
    only the fields are kept."""
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    text = F.ltrim("value", F.lit(_PUNCTUATION))
    # Nearly every piece has a single brace, which begins a record; only others are searched.
    alone = text.rlike(f"^{_KEY}") & (F.locate("{", text, 2) == 0)
    parts = F.when(alone, F.array(F.lit(" "), text)).otherwise(
        F.split(F.concat(F.lit(" "), "value"), _RECORD_START))
    pieces = spark.read.option("lineSep", "}").text(paths).select(parts.alias("_parts"), *_lineage(), place.alias("_place"))
    last = F.when(F.size("_parts") > 1, F.element_at("_parts", -1))
    split = (pieces.select(F.substr(F.col("_parts")[0], F.lit(2)).alias("_head"),
                           F.slice("_parts", 2, F.greatest(F.size("_parts") - 2, F.lit(0))).alias("_cut"),
                           last.alias("_last"), *LINEAGE_COLUMNS, "_place")
             .withColumn("record", _parse_record(F.col("_last"))))
    loose = F.col("record").isNull() | ~F.col("_head").rlike(_BETWEEN)
    return split.select("record", *LINEAGE_COLUMNS, F.when(F.size("_cut") > 0, F.col("_cut")).alias("_cut"),
                        *[F.when(loose, F.col(c)).alias(c) for c in ("_head", "_last", "_place")])


def json_records(pieces: DataFrame, loose: bool = True, cut: bool = True) -> DataFrame:
    """One row per JSON record: ``record`` (map of key to text, NULL when it is
    broken), ``_line`` (the text of a broken record) and lineage. ``pieces`` comes
    from :func:`json_pieces` and is read several times. Pieces known to hold no loose
    text, or no record that was cut off, needn't be searched for any."""
    out = pieces.where(F.col("record").isNotNull()).select(
        "record", F.lit(None).cast("string").alias("_line"), *LINEAGE_COLUMNS)
    broken = []
    if cut:
        broken.append(pieces.where(F.col("_cut").isNotNull()).select(
            F.lit(None).cast("map<string,string>").alias("record"), F.explode("_cut").alias("_line"),
            *LINEAGE_COLUMNS))
    if loose:
        broken.append(_loose_records(pieces))
    tidy = F.regexp_replace(F.regexp_replace("_line", _LEAD, ""), _TRAIL, "")
    for rows in broken:
        rows = rows.withColumn("_line", tidy)
        out = out.unionByName(rows.where(F.col("record").isNotNull() | (F.col("_line") != "")))
    return out


def _loose_records(pieces: DataFrame) -> DataFrame:
    """Broken records and those with a brace inside a text. The latter go on in the
    next piece as long as a text is open."""
    parts = F.array(F.struct(F.lit(0).alias("n"), F.col("_head").alias("text")),
                    F.struct(F.lit(1).alias("n"), F.when(F.col("record").isNull(), F.col("_last")).alias("text")))
    loose = (pieces.where(F.col("_head").isNotNull())
             .select(F.explode(parts).alias("part"), "_place", *LINEAGE_COLUMNS)
             .where(F.col("part.text").isNotNull())
             .select(F.struct("_place", "part.n", "part.text").alias("part"), *LINEAGE_COLUMNS))
    begins = F.col("part.n") == 1
    bare = F.regexp_replace("part.text", r"\\.", "")
    quotes = F.length(bare) - F.length(F.replace(bare, F.lit('"'), F.lit("")))
    in_file = Window.partitionBy("landing_file").orderBy("part")
    in_run = Window.partitionBy("landing_file", "_run").orderBy("part")
    earlier = F.sum("_quotes").over(in_run.rowsBetween(Window.unboundedPreceding, -1))
    return (loose.withColumn("_quotes", quotes).withColumn("_run", F.count_if(begins).over(in_file))
            .withColumn("_goes_on", ~begins & (F.col("_run") > 0) & (earlier % 2 == 1))
            .withColumn("_record", F.count_if(~F.coalesce("_goes_on", F.lit(False))).over(in_file))
            .groupBy(*LINEAGE_COLUMNS, "_record").agg(F.array_sort(F.collect_list("part")).alias("_parts"))
            .select(F.concat_ws("}", F.col("_parts.text")).alias("_line"), *LINEAGE_COLUMNS)
            .select(_parse_record(F.col("_line")).alias("record"), "_line", *LINEAGE_COLUMNS))


def discover_json_columns(pieces: DataFrame, schema: FeedSchema, rescue: list[str]) -> DataFrame:
    """Add every key that the records in ``pieces`` carry to ``schema``, but for those
    named in ``rescue``. Returns the records, as :func:`json_records` does.

    Files seldom hold anything but whole records. One look at all pieces tells their
    keys and whether there is more, so that the search for records in loose text is
    only made where there is some."""
    spaced = F.coalesce(F.col("_head").rlike(_BETWEEN), F.lit(True))
    loose = ~spaced | (F.col("record").isNull() & F.col("_last").isNotNull())
    # Many records carry the same keys, so these are first told apart as a whole.
    alike = pieces.groupBy("landing_file", F.map_keys("record").alias("keys")).agg(
        F.max(loose).alias("loose"), F.max(F.col("_cut").isNotNull()).alias("cut"))
    found = (alike.select("landing_file", "loose", "cut", F.explode_outer("keys").alias("k"))
             .groupBy("k").agg(F.min("landing_file").alias("file"), F.max("loose").alias("loose"),
                               F.max("cut").alias("cut")).collect())
    keys = {(r.file, r.k) for r in found if r.k is not None}
    any_loose, any_cut = any(r.loose for r in found), any(r.cut for r in found)
    if any_loose:
        more = (_loose_records(pieces).select("landing_file", F.explode(F.map_keys("record")).alias("k"))
                .groupBy("k").agg(F.min("landing_file").alias("file")))
        keys |= {(r.file, r.k) for r in more.collect()}
    schema.add([k for _, k in sorted(keys) if k not in rescue])
    return json_records(pieces, any_loose, any_cut)


def read_json_files(spark: SparkSession, paths: list[str], schema: FeedSchema,
                    discover: bool = True, rescue: list[str] | None = None,
                    pieces: DataFrame | None = None) -> DataFrame:
    """Read JSON array files into the feed's text columns with rescue.

    ``pieces`` may pass already parsed (for example persisted) pieces of
    the same files, so discovery and the read share one parse."""
    if pieces is None:
        pieces = json_pieces(spark, paths)
    records = discover_json_columns(pieces, schema, rescue or []) if discover else json_records(pieces)
    known = F.array(*[F.lit(c) for c in schema.columns])
    extra = F.map_filter("record", lambda k, v: ~F.array_contains(known, k))
    rescued = F.when(
        F.col("record").isNull(),
        F.to_json(F.create_map(F.lit("_raw"), F.col("_line"),
                               F.lit("_file_path"), F.col("landing_file")))
    ).when(F.size(extra) > 0,
           F.to_json(F.map_concat(extra, F.create_map(F.lit("_file_path"), F.col("landing_file")))))
    return records.select(*[F.col("record")[c].alias(c) for c in schema.columns],
                          rescued.alias("_rescued_data"), "landing_file", "landed_at")
