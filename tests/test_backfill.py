"""Row changes between versions, rebuilds after a rule change, and SQL names.
The rows are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from strata.functions.predicates import one_of
from strata.operators import compare
from strata.operators.compare import row_changes
from strata.plans.backfill import COMMENTS, Rebuild, with_check
from strata.plans.retail import SEGMENTS, SILVER_RULES, Bronze
from strata.session import new_workspace
from strata.sources.catalog import describe_tables, register_table
from tests.fixtures import golden_bronze


def test_row_changes_against_counting(spark):
    draw = random.Random(3)

    def rows(n):
        return [(draw.choice([1, 2, None]), draw.choice(["a", "b", None])) for _ in range(n)]
    before, after = rows(200) + [(9, "often")] * 300, rows(150) + [(9, "often")] * 100
    schema = "_new int, x string"
    got = row_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).first()
    b, a = Counter(before), Counter(after)
    assert tuple(got) == (500, 250, (a - b).total(), (b - a).total())
    none = spark.createDataFrame([], schema)
    assert tuple(row_changes(none, none).first()) == (0, 0, 0, 0)


@pytest.mark.parametrize("shares", [1, 7, compare.SHARES])
def test_only_changed_shares_are_compared(spark, monkeypatch, shares):
    monkeypatch.setattr(compare, "SHARES", shares)
    before = spark.range(1000).selectExpr("id % 900 AS id", "nullif(id % 5, 3) AS x")
    after = before.where("id <> 7").unionByName(spark.createDataFrame([(None, None)] * 2, before.schema))
    changes = row_changes(before, after)
    assert tuple(changes.first()) == (1000, 1000, 2, 2)
    assert "LeftSemi" in changes._jdf.queryExecution().optimizedPlan().toString()
    assert tuple(row_changes(before, before.orderBy("x")).first()) == (1000, 1000, 0, 0)


@pytest.fixture(scope="module")
def rebuilt(spark):
    bronze = golden_bronze(spark)
    corporate = bronze.clientes.where("customer_id = '3'").selectExpr(
        *[c for c in bronze.clientes.columns if c not in ("email", "segmento")],
        "'eva@example.com' AS email", "'Corporate' AS segmento")
    newer = corporate.selectExpr(*[c for c in corporate.columns if c not in ("customer_id", "fecha_registro")],
                                 "'2' AS customer_id", "'2024-01-01' AS fecha_registro")
    bronze = Bronze(bronze.clientes.unionByName(corporate).unionByName(newer), bronze.productos, bronze.pedidos,
                    bronze.detalle_pedidos)
    return Rebuild(spark, bronze, new_workspace(spark, "test_rebuild"))


def test_a_changed_rule_reaches_every_table(rebuilt):
    before = rebuilt.run()
    again = rebuilt.run()
    assert {tuple(r)[3:] for r in rebuilt.changes(before, again).collect()} == {(0, 0)}
    rules = with_check(SILVER_RULES, "clientes", "category_segmento",
                       lambda: one_of("segmento", [*SEGMENTS, "Corporate"]))
    got = {r.table_name: tuple(r)[1:] for r in rebuilt.changes(before, rebuilt.run(rules)).collect()}
    # Customer 3 is valid now, which releases order 103; customer 2 has a later version.
    assert got["clientes"] == (4, 6, 2, 0)
    assert got["dim_cliente"] == (3, 4, 2, 1)
    assert got["fact_ventas"] == (4, 5, 1, 0)
    assert {t for t, (_, _, added, removed) in got.items() if added or removed} == {
        "clientes", "dim_cliente", "fact_ventas"}
    with pytest.raises(ValueError):
        with_check(SILVER_RULES, "clientes", "no_such_rule", "true")


def test_names_follow_the_latest_version(spark, rebuilt):
    rebuilt.run()
    rebuilt.register(COMMENTS)
    rows = spark.table("gold.fact_ventas").count()
    rebuilt.run(with_check(SILVER_RULES, "clientes", "category_segmento", "segmento = 'Premium'"))
    assert spark.table("gold.fact_ventas").count() == rows
    rebuilt.register(COMMENTS)
    assert spark.sql("SELECT count(*) FROM gold.fact_ventas").first()[0] < rows
    found = {r.table_name: (r.comment, r.quality) for r in describe_tables(spark, ["silver", "gold"]).collect()}
    assert found["clientes"] == ("Clientes validados", "silver")
    assert found["dim_fecha"] == ("Dimension calendario", None)


def test_a_name_takes_other_columns(spark):
    ws = new_workspace(spark, "test_names")
    spark.range(3).write.parquet(f"{ws}/a")
    spark.range(2).selectExpr("id", "'it''s' AS text").write.parquet(f"{ws}/b")
    for part in "ab":
        register_table(spark, "test_names", "t", f"{ws}/{part}", "it's a test", "gold")
    assert spark.table("test_names.t").columns == ["id", "text"]
    assert [tuple(r)[2:] for r in describe_tables(spark, ["test_names"]).collect()] == [("it's a test", "gold", 2)]
