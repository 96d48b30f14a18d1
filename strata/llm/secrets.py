"""Secret scans: find credentials, and link the parts of multipart ones.

Strong patterns (assignments to password-like names, access key ids, long hex
strings) are always reported. Weak candidates are reported only when their
complementary parts belong to them: a bare 40-character key with an
identifier, a user name with a secret, an endpoint with both. Parts belong
together on the lines of one scope, whatever their distance: a settings section
or bracketed block, or else a run of lines up to a blank one. Within a line, and
across scopes, they do if they stand close by, which an interval join over
position bins finds.

Everything is built from SQL functions. Positions count code points; the end
is exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import read_documents, stored


@dataclass(frozen=True)
class Part:
    """A kind of credential part: its pattern, the group whose length counts
    and how long that must be, the role it plays, and the roles that must
    belong to it before it is reported (none: always reported)."""
    kind: str
    pattern: str
    group: int
    least: int
    role: str | None
    needs: tuple[str, ...] = ()


PARTS = (
    Part("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 8, "secret"),
    Part("access", r"AKIA[A-Z0-9]+", 0, 16, "identity"),
    Part("hex", r"[0-9a-f]{32,}", 0, 32, None),
    Part("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40, "secret", ("identity",)),
    Part("user", r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""",
         0, 1, "identity", ("secret",)),
    Part("endpoint", r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", 0, 1, None, ("identity", "secret")),
)
BASE = ("assign", "access", "hex")
REACH = 300
BLANK_LINE = r"\n\s*\n"
BLOCK = r"\n\["  # a section's name, or a block that opens at the start of a line


def _matches(text: Column, number: int, part: Part) -> Column:
    """Every match of one pattern: part number, place among its matches, the
    characters, lines, blank lines and blocks since the last one, its length,
    and whether it is long enough. No match holds a line break."""
    whole = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group))
    hits = F.zip_with(whole, counted, lambda w, c: F.struct(
        F.length(w).alias("length"), (F.length(c) >= part.least).alias("valid")))
    rows = F.zip_with(F.split(text, part.pattern, -1), hits, lambda gap, hit: F.struct(
        gap.alias("gap"), hit["length"].alias("length"), hit["valid"].alias("valid")))
    return F.transform(F.filter(rows, lambda r: r["length"].isNotNull()), lambda r, i: F.struct(
        F.lit(number).alias("part"), i.alias("nth"), F.length(r["gap"]).alias("gap"),
        F.regexp_count(r["gap"], F.lit(r"\n")).alias("lines"),
        F.regexp_count(r["gap"], F.lit(BLANK_LINE)).alias("blanks"),
        F.regexp_count(F.concat(F.when(i == 0, "\n").otherwise(""), r["gap"]), F.lit(BLOCK)).alias("blocks"),
        r["length"].alias("length"), r["valid"].alias("valid")))


def _any_match(text: Column) -> Column:
    hit = F.lit(False)
    for part in PARTS:
        hit = hit | text.rlike(part.pattern)
    return hit


def text_key(text: Column) -> Column:
    """Names a text, so that its copies are searched and linked as one."""
    return F.md5(F.coalesce(text, F.lit("")))


def _by_part(values: list) -> Column:
    """The value of this list that belongs to the row's part."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("part") + 1)


def _bins(first: Column, last: Column, reach: int) -> Column:
    return F.explode(F.sequence(F.floor(first / reach), F.floor(last / reach)))


def link_parts(spans: DataFrame, reach: int = REACH) -> DataFrame:
    """Strong spans, and the weak ones that all needed roles belong to. Takes
    key, part, start, end, scope and line; returns the first four.

    Parts with a role that follow each other within ``reach`` characters, from
    the end of one to the start of the next, form a group; a weak span belongs
    to the groups within ``reach`` of it. Groups and scopes are summed up before
    the joins, so many candidates close together never pair up with each other."""
    roles = spans.withColumn("role", _by_part([p.role for p in PARTS])).where("role is not null")
    order = Window.partitionBy("key").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    groups = (roles.withColumn("new", F.coalesce(F.col("start") - before > reach, F.lit(True)).cast("int"))
              .withColumn("group", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("key", "group")
              .agg(F.min("start").alias("first"), F.max("end").alias("last"), F.collect_set("role").alias("roles"))
              .withColumn("bin", _bins(F.col("first") - reach, F.col("last") + reach, reach)))
    scopes = (roles.groupBy("key", "scope", "role")
              .agg(F.min("line").alias("first_line"), F.max("line").alias("last_line")))
    needs = F.array(*[F.array(*[F.lit(n) for n in p.needs]).cast("array<string>") for p in PARTS])
    needs = F.element_at(needs, F.col("part") + 1)
    weak = spans.where(F.size(needs) > 0)
    near = (weak.withColumn("bin", _bins(F.col("start"), F.col("end"), reach)).join(groups, ["key", "bin"])
            .where((F.col("last") >= F.col("start") - reach) & (F.col("first") <= F.col("end") + reach))
            .select("key", "part", "start", "end", F.explode("roles").alias("role")))
    same = (weak.join(scopes, ["key", "scope"])
            .where((F.col("first_line") != F.col("line")) | (F.col("last_line") != F.col("line")))
            .select("key", "part", "start", "end", "role"))
    linked = (near.union(same).where(F.array_contains(needs, F.col("role")))
              .groupBy("key", "part", "start", "end").agg(F.count_distinct("role").alias("met"))
              .where(F.col("met") == F.size(needs)))
    return (spans.where(F.size(needs) == 0).select("key", "part", "start", "end")
            .union(linked.select("key", "part", "start", "end")))


def _spans(found: DataFrame) -> DataFrame:
    """Linked spans (key, part, start, end) from rows of key and found."""
    rows = found.select("key", F.inline("found")).distinct()
    upto = Window.partitionBy("key", "part").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(upto)
    block, blank = F.sum("blocks").over(upto), F.sum("blanks").over(upto)
    spans = (rows.select("*", end.alias("end"), F.sum("lines").over(upto).alias("line"),
                         F.when(block > 0, -block).otherwise(blank).alias("scope")).where("valid")
             .select("key", "part", (F.col("end") - F.col("length")).alias("start"), "end", "scope", "line"))
    return link_parts(spans)


def _search(docs: DataFrame, *carried: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    found = F.flatten(F.array_compact(F.array(*[
        F.when(text.rlike(p.pattern), _matches(text, n, p)) for n, p in enumerate(PARTS)])))
    return docs.select(*carried, "text").select(*carried, text_key(F.col("text")).alias("key"), found.alias("found"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, part, end)
    sorted by start; ``part`` indexes PARTS.

    Null and empty texts have no spans. Repeated rows and null ids are kept."""
    rows = stored(_search(docs, "doc_id"), "secrets")
    spans = _spans(rows.where(F.size("found") > 0)).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "part", "end"))).alias("spans"))
    hit = rows.where(F.size("found") > 0).join(spans, "key", "left")
    none = F.expr("array()").cast(spans.schema["spans"].dataType)
    return (hit.select("doc_id", F.coalesce("spans", none).alias("spans"))
            .union(rows.where(F.size("found") == 0).select("doc_id", none)))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every found span replaced by ``mark``; n_chars, where
    there is such a column, follows the text. Documents without any match pass
    through unread by the join."""
    hit = F.coalesce(_any_match(F.col("text")), F.lit(False))
    before = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    islands = (_spans(stored(_search(docs.where(hit)), "secrets"))
               .withColumn("new", F.coalesce(F.col("start") >= F.max("end").over(before), F.lit(True)))
               .withColumn("island", F.sum(F.col("new").cast("int")).over(upto))
               .groupBy("key", "island").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    after = F.lag("end", 1, 0).over(Window.partitionBy("key").orderBy("start"))
    cuts = (islands.withColumn("after", after).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("after", "start", "end"))).alias("cuts"))
        .select(F.col("key").alias("cut_key"), F.struct("cuts").alias("found_cuts")))
    rows = docs.where(hit).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    rows = rows.join(cuts, text_key(F.col("doc.text")) == F.col("cut_key"), "left")
    text, spans = F.col("doc.text"), F.col("found_cuts.cuts")
    kept = F.transform(spans, lambda c: F.concat(
        F.substring(text, (c["after"] + 1).cast("int"), (c["start"] - c["after"]).cast("int")), F.lit(mark)))
    tail = F.substring(text, (F.element_at(spans, -1)["end"] + 1).cast("int"), F.length(text))
    clean = F.coalesce(F.concat(F.array_join(kept, ""), tail), text)
    changed = rows.withColumn("clean", clean).select(*[
        F.col("clean").alias(c) if c == "text" else
        F.length("clean").cast("long").alias(c) if c == "n_chars" else
        F.col(f"doc.`{c}`") for c in docs.columns])
    return docs.where(~hit).union(changed)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(read_documents(spark, folder))
    base = F.filter("spans", lambda s: s["part"] < len(BASE))

    def joined(spans: Column) -> Column:
        kinds = F.array(*[F.lit(p.kind) for p in PARTS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(kinds, s["part"] + 1), s["start"], s["end"])), ",")

    def count(part: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["part"] == part)).cast("long")
    return found.select("doc_id", *[count(n).alias(f"n_{kind}") for n, kind in enumerate(BASE)],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
