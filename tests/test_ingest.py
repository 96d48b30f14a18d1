"""File ingest: header binding, rescue, schema discovery, progress, restarts.

Every file here is made up by the test, including the deliberately broken
records."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from strata.sources.feeds import FeedSchema, discover_json_columns, json_pieces, json_records
from strata.streaming.ingest import FeedIngest

COLS = ["id", "name", "city"]


def write(path: str, text: str, mtime: float | None = None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="strata-ingest-")


def ingest(spark, work, fmt, **kw):
    return FeedIngest(spark, fmt, f"{work}/landing/feed", f"{work}/bronze",
                      f"{work}/_checkpoints", COLS, **kw)


def rows(job):
    b = job.read()
    cols = [c for c in b.columns if not c.startswith("_") and c not in ("landing_file",
                                                                       "landed_at")]
    got = [tuple(r[c] for c in cols) for r in b.collect()]
    return b, sorted(got, key=lambda t: tuple((v is None, v or "") for v in t)), cols


def test_csv_binds_by_header_and_rescues(spark, work):
    write(f"{work}/landing/feed/a.csv",
          "id,name,city\n1, Ana ,Lima\n2,Luis,Quito,EXTRA\n5,Short\n")
    write(f"{work}/landing/feed/b.csv", "phone,city,name,id\n555,Cali,Eva,3\n,Cusco,Leo,4\n")
    job = ingest(spark, work, "csv")
    job.run()
    b, got, cols = rows(job)
    assert cols == ["id", "name", "city", "phone"]
    assert got == [("1", " Ana ", "Lima", None), ("2", "Luis", "Quito", None),
                   ("3", "Eva", "Cali", "555"), ("4", "Leo", "Cusco", None),
                   ("5", "Short", None, None)]
    rescued = {r.id: r._rescued_data for r in b.collect()}
    assert rescued["1"] is None and rescued["3"] is None
    assert "EXTRA" in rescued["2"]
    assert rescued["5"] is not None


def test_json_lines_rescue_and_discovery(spark, work):
    write(f"{work}/landing/feed/a.json", "\n".join([
        "[",
        '{"id":"1","name":"Ana","city":"Lima","pay":"card"}',
        ',{"id":"2","name":"Luis","city":"Quito","pay":"cash","coupon":"X1"}',
        ',{"id": 3, "name": "tru',
        ',{"id":"4","Name":"Eva","city":"Cali","pay":"card"}',
        "]"]))
    job = ingest(spark, work, "json", rescue_keys=["coupon"])
    job.run()
    b, got, cols = rows(job)
    assert cols == ["id", "name", "city", "pay"]
    assert got == [("1", "Ana", "Lima", "card"), ("2", "Luis", "Quito", "cash"),
                   ("4", None, "Cali", "card"), (None, None, None, None)]
    by_id = {r.id: r._rescued_data for r in b.collect()}
    assert by_id["1"] is None
    assert json.loads(by_id[None])["_raw"] == '{"id": 3, "name": "tru'


def test_progress_and_overwrite(spark, work):
    write(f"{work}/landing/feed/a.csv", "id,name,city\n1,Ana,Lima\n", mtime=1_700_000_000)
    job = ingest(spark, work, "csv")
    job.run()
    job.run()
    assert job.read().count() == 1
    write(f"{work}/landing/feed/a.csv", "id,name,city\n9,Zed,Rome\n8,Yan,Oslo\n")
    write(f"{work}/landing/feed/b.csv", "id,name,city\n2,Luis,Quito\n", mtime=1_600_000_000)
    job.run()
    ids = sorted(r.id for r in job.read().collect())
    assert ids == ["1", "2"]
    write(f"{work}/landing/feed/c.csv", "id,name,city,zone\n3,Eva,Cali,N\n")
    job.run()
    history = job.schema_history()
    assert [cols for _, cols in history] == [COLS, COLS, COLS + ["zone"]]
    assert job.read().where("id = '1'").first().zone is None


def test_restart_commits_each_batch_once(spark, work):
    for i in range(4):
        write(f"{work}/landing/feed/f{i}.csv", f"id,name,city\n{i},n{i},c{i}\n",
              mtime=1_700_000_000 + i)
    calls = []

    def stop_once(batch_id):
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("stop")

    with pytest.raises(Exception):
        ingest(spark, work, "csv", max_files_per_batch=1, on_batch_written=stop_once).run()
    ingest(spark, work, "csv", max_files_per_batch=1).run()
    assert sorted(r.id for r in ingest(spark, work, "csv").read().collect()) == \
        ["0", "1", "2", "3"]


def test_csv_quotes_and_repeated_names(spark, work):
    write(f"{work}/landing/feed/a.csv", 'id,name,city,name\n1,"say ""hi"", ok",Lima,twice\n')
    job = ingest(spark, work, "csv")
    job.run()
    (row,) = job.read().collect()
    assert (row.id, row.name, row.city) == ("1", 'say "hi", ok', "Lima")
    assert json.loads(row._rescued_data)["name (4)"] == "twice"


def test_a_backlog_larger_than_a_batch_is_taken_whole(spark, work, monkeypatch):
    monkeypatch.setattr("strata.streaming.ingest.BATCH_BYTES", 1)
    for i in range(3):
        write(f"{work}/landing/feed/{i}.csv", f"id,name,city\n{i},n,c\n")
    job = ingest(spark, work, "csv")
    job.run()
    got = job.read().select("id", "_batch").collect()
    assert sorted(r.id for r in got) == ["0", "1", "2"] and len({r["_batch"] for r in got}) == 3


def test_json_layouts_keep_text_and_every_new_key(spark, work):
    records = [{"id": "1", "name": 'a, "id": 5, b'}, {"id": 12345678.90, "name": "x"}]
    text = json.dumps(records).replace("12345678.9", "12345678.90")
    write(f"{work}/landing/feed/one_line.json", text)
    write(f"{work}/landing/feed/pretty.json",
          json.dumps(records, indent=2).replace("12345678.9", "1000.10"))
    write(f"{work}/landing/feed/rare.json", "\n".join(
        ["["] + [f',{{"id":{i},"name":"n"}}' for i in range(10, 19)] + [',{"id":19,"zone":"N"}', "]"]))
    for batch in (None, 1):
        place = f"{work}/{batch}"
        job = FeedIngest(spark, "json", f"{work}/landing/feed", f"{place}/bronze", f"{place}/_checkpoints",
                         COLS, max_files_per_batch=batch)
        job.run()
        b, got, cols = rows(job)
        assert cols == ["id", "name", "city", "zone"]
        ids = [r[0] for r in got]
        assert sorted(ids) == sorted(["1", "1", "1000.10", "12345678.90", *map(str, range(10, 20))])
        assert got[0][1] == 'a, "id": 5, b' and [r[0] for r in got if r[3] == "N"] == ["19"]
        assert b.where("_rescued_data is not null").count() == 0


def records(n, texts):
    """Flat records with numbers, odd texts and an empty one."""
    return [{"id": str(i), "name": texts[i % len(texts)], "size": i + 0.5} for i in range(n)] + [{}]


ODD_TEXTS = ["plain", "a } b", "}}{}", '", {', 'say \\"hi\\"} {"id": 1, "x": 2}', "{", "]\\\\", "x,{", "né}"]


@pytest.mark.parametrize("layout", [
    lambda rs: json.dumps(rs), lambda rs: json.dumps(rs, indent=2), lambda rs: json.dumps(rs, indent=None).replace(
        '}, {"id"', '}\n, {"id"'), lambda rs: "\n".join(map(json.dumps, rs)), lambda rs: json.dumps(rs, ensure_ascii=False)])
def test_json_records_in_any_layout_over_many_tasks(spark, work, layout):
    want = records(300, ODD_TEXTS)
    write(f"{work}/a.json", layout(want))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        pieces = json_pieces(spark, [f"{work}/a.json"])
        assert pieces.rdd.getNumPartitions() > 4
        got = json_records(pieces).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(json.dumps(r.record, sort_keys=True) for r in got) == sorted(
        json.dumps({k: str(v) for k, v in r.items()}, sort_keys=True) for r in want)


@pytest.mark.parametrize("indent", [None, 2])
def test_broken_records_harm_no_other(spark, work, indent):
    texts = [json.dumps(r, indent=indent) for r in records(12, ["plain", "a } b"])]
    broken = {0: '{"id": 1', 3: '{"id": "3", "na', 4: '{"id": "4", "name": "x', 6: '{"i', 8: '{"id": "8", "name": "u}v',
              11: '{"id": oops}', 12: '{"id": "12", "name"'}
    for i, text in broken.items():
        texts[i] = text
    write(f"{work}/a.json", "[" + "\n,".join(texts) + "\n]")
    got = json_records(json_pieces(spark, [f"{work}/a.json"])).collect()
    assert sorted(r.record["id"] for r in got if r.record) == sorted(str(i) for i in range(12) if i not in broken)
    assert sorted(r._line for r in got if r.record is None) == sorted(t.rstrip("}") if t.endswith("s}") else t
                                                                    for t in broken.values())


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_changed_files_are_told_by_content(spark, work, fmt):
    def deliver(name, people, mtime):
        text = ("id,name,city\n" + "".join(f"{i},{n},\n" for i, n in people) if fmt == "csv"
                else json.dumps([{"id": str(i), "name": n} for i, n in people]))
        write(f"{work}/landing/feed/{name}.{fmt}", text, mtime)
    first = [(1, "ann"), (2, "bob")]
    for name in ("same", "touched", "changed", "gone"):
        deliver(name, first, 1_700_000_000)
    job = FeedIngest(spark, fmt, f"{work}/landing/feed", f"{work}/bronze", f"{work}/_checkpoints", COLS)
    job.run()
    assert job.changed_files() == []
    deliver("touched", first, 1_700_009_000)
    deliver("changed", [(1, "bob"), (2, "ann")], 1_700_000_000)  # same size, time and values
    os.remove(f"{work}/landing/feed/gone.{fmt}")
    (found,) = job.changed_files()
    assert found.endswith(f"/changed.{fmt}")
    job.replace([found])
    assert job.changed_files() == [] and job.read().count() == 8


def test_whole_records_are_kept_once(spark, work):
    """A sound record is held as fields only; texts are held for broken ones."""
    write(f"{work}/a.json", '[\n{"a":"1","b":2.50}\n,{"a":"3"\n,{"a":"{4}"}\n]')
    pieces = json_pieces(spark, [f"{work}/a.json"])
    sound = pieces.where("record IS NOT NULL AND _cut IS NULL").select("record", "_head", "_last", "_place").collect()
    assert [tuple(r) for r in sound] == [({"a": "1", "b": "2.50"}, None, None, None)]
    got = {str(r.record or r._line) for r in json_records(pieces).collect()}
    assert got == {"{'a': '1', 'b': '2.50'}", '{"a":"3"', "{'a': '{4}'}"}


@pytest.mark.parametrize("name,cut,searched", [("x", "", False), ("x", ',{"id":"3"\n', False), ("a } b", "", True)])
def test_loose_text_is_searched_only_where_there_is_some(spark, work, name, cut, searched):
    """The keys of all records are found either way, in the order of the files."""
    write(f"{work}/a.json", f'[\n{{"id":"1","zone":"N"}}\n{cut},{{"id":"2"}}\n]')
    write(f"{work}/b.json", json.dumps([{"id": "4", "area": name}]))
    schema = FeedSchema(["id"])
    found = discover_json_columns(json_pieces(spark, [f"{work}/a.json", f"{work}/b.json"]), schema, [])
    assert schema.columns == ["id", "zone", "area"]
    got = found.collect()
    assert sorted(r.record["id"] for r in got if r.record) == ["1", "2", "4"]
    assert [r._line for r in got if not r.record] == (['{"id":"3"'] if cut else [])
    assert ("Window" in found._jdf.queryExecution().optimizedPlan().toString()) == searched
