"""Generic operators: key lookups, shares and top-k."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.dimensional import lookup_key, one_per_key
from strata.operators.measures import (
    Dimension,
    StarModel,
    count_measure,
    share_of_total,
    sum_measure,
    top_k,
)


def test_lookups_never_multiply_rows(spark):
    facts = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k int")
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")
    kept = lookup_key(facts, keys, "k", "found")
    assert sorted((r.k, r.found) for r in kept.collect() if r.k is not None) == \
        [(1, 1), (2, 2), (3, None)]
    assert kept.count() == 4
    semi = lookup_key(facts, keys, "k", "found", keep_missing=False)
    assert sorted(r.k for r in semi.collect()) == [1, 2]


def test_one_per_key_is_deterministic(spark):
    rows = [(1, "b", 2), (1, "b", 3), (1, "a", 9), (2, None, 1), (2, "x", None)]
    df = spark.createDataFrame(rows, "k int, s string, n int")
    for parts in (1, 3):
        got = sorted(tuple(r) for r in one_per_key(df.repartition(parts), ["k"]).collect())
        assert got == [(1, "b", 3), (2, "x", None)]


def test_share_and_top_k(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 3), ("b", "x", 0)],
                               "g string, h string, v int")
    shares = {(r.g, r.h): r.share for r in share_of_total(df, "v", ["g"]).collect()}
    assert shares == {("a", "x"): 0.25, ("a", "y"): 0.75, ("b", "x"): None}
    top = top_k(df, 2, [F.col("v").desc(), F.col("h").asc()]).collect()
    assert [(r["rank"], r.h, r.v) for r in top] == [(1, "y", 3), (2, "x", 1)]


def small_star(spark) -> StarModel:
    """Six sales; customer 3, product "z" and day 4 have no dimension row."""
    fact = spark.createDataFrame(
        [(1, "x", 1, "web", 10), (1, "x", 2, "web", 20), (2, "y", 2, "shop", 5),
         (2, "x", 3, "web", None), (3, "z", 3, "shop", 7), (1, "y", 4, "shop", 1)],
        "customer int, product string, day int, channel string, amount int")
    customers = spark.createDataFrame([(1, "A"), (2, "B")], "id int, segment string")
    products = spark.createDataFrame([("x", "toys"), ("y", "books")], "id string, category string")
    days = spark.createDataFrame([(1, "jan"), (2, "jan"), (3, "feb")], "id int, month string")
    return StarModel(fact, [
        Dimension("customer", customers, "id", "customer", {"segment": "segment"}),
        Dimension("calendar", days, "id", "day", {"month": "month"}, bounded=True),
        Dimension("product", products, "id", "product", {"category": "category"})])


def summary(spark, by: list) -> dict:
    rows = small_star(spark).summarize(by, [count_measure("n"), sum_measure("total", "amount")])
    return {tuple(r)[:-2]: tuple(r)[-2:] for r in rows.collect()}


def test_measures_by_any_mix_of_dimensions(spark):
    assert summary(spark, []) == {(): (6, 43)}
    assert summary(spark, ["month"]) == {("jan",): (3, 35), ("feb",): (2, 7), (None,): (1, 1)}
    assert summary(spark, ["month", "segment"]) == {
        ("jan", "A"): (2, 30), ("jan", "B"): (1, 5), ("feb", "B"): (1, None),
        ("feb", None): (1, 7), (None, "A"): (1, 1)}
    assert summary(spark, ["segment", "category"]) == {
        ("A", "toys"): (2, 30), ("A", "books"): (1, 1), ("B", "books"): (1, 5),
        ("B", "toys"): (1, None), (None, None): (1, 7)}
    mixed = ("place", "concat(segment, '-', channel)", ["segment", "channel"])
    assert summary(spark, [mixed, "channel"]) == {
        ("A-web", "web"): (2, 30), ("B-shop", "shop"): (1, 5), ("B-web", "web"): (1, None),
        (None, "shop"): (1, 7), ("A-shop", "shop"): (1, 1)}


def test_the_calendar_is_joined_before_grouping(spark, capsys):
    small_star(spark).summarize(["month", "segment"], [count_measure("n")]).explain()
    plan = capsys.readouterr().out
    first_grouping = [line for line in plan.splitlines() if "partial_count" in line][-1]
    assert "month" in first_grouping and "day" not in first_grouping
