"""History and as-of joins, baskets and their laws, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from strata.operators.history import as_of_join, version_intervals
from strata.plans import behaviour, reports
from strata.plans.behaviour import frequent_pairs


def day(n: int | None) -> dt.date | None:
    return None if n is None else dt.date(2024, 1, 1) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def versions(spark):
    """(id, day, city): a null date, repeated rows, equal dates with other cities."""
    draw = random.Random(4)
    rows = [(draw.randint(1, 30), draw.choice([None, *range(40)]), draw.choice("abc")) for _ in range(400)]
    rows += rows[:50]
    return rows, spark.createDataFrame([(i, day(d), c) for i, d, c in rows], "id int, since date, city string")


def test_intervals_neither_overlap_nor_leave_gaps(versions):
    rows, df = versions
    got = version_intervals(df, "id", "since").collect()
    assert len(got) == len({(i, d) for i, d, _ in rows})
    for _, group in itertools.groupby(sorted(got, key=lambda r: (r.id, r.since or dt.date.min)), lambda r: r.id):
        group = list(group)
        assert [r.valid_to for r in group] == [*[r.since for r in group[1:]], None]
        assert [r.is_current for r in group] == [False] * (len(group) - 1) + [True]


def test_as_of_join_keeps_every_row_once(spark, versions):
    rows, df = versions
    # One key holds a third of all rows; 99 has no version.
    asked = [(k, i, n % 45) for n, (k, i) in enumerate(
        itertools.chain(((k, 7) for k in range(1000)), ((k, k % 31 or 99) for k in range(1000, 3000))))]
    facts = spark.createDataFrame([(k, i, day(d)) for k, i, d in asked], "k int, who int, at date")
    got = {r.k: r.city for r in as_of_join(facts, "who", "at", version_intervals(df, "id", "since"), "id",
                                           "since", {"city": "city"}).collect()}
    assert len(got) == len(asked)
    for k, i, d in asked:
        held = [(-1 if s is None else s, c) for v, s, c in rows if v == i and (s is None or s <= d)]
        assert got[k] == (max(held)[1] if held else None)


def test_pairs_against_counting_all(spark):
    draw = random.Random(9)
    orders = [set(draw.choices(range(40), weights=[1 / (i + 1) for i in range(40)], k=draw.randint(1, 6)))
              for _ in range(500)]
    orders.append(set(range(3000)))  # one order of everything
    rows = [(n, p) for n, items in enumerate(orders) for p in items]
    got = frequent_pairs(spark.createDataFrame(rows, "o int, p int"), "o", "p", 0.01).collect()
    single = Counter(p for items in orders for p in items)
    pairs = Counter(pair for items in orders[:-1] for pair in itertools.combinations(sorted(items), 2))
    want = {}
    for (a, b), n in pairs.items():
        n += 1  # the order of everything holds each pair
        if n / 501 >= 0.01:
            want[a, b] = (n, n / 501, n / single[a], n * 501 / (single[a] * single[b]))
    assert {(r.item_a, r.item_b): tuple(r)[2:] for r in got} == {k: pytest.approx(v) for k, v in want.items()}
    assert 10 < len(want) < len(pairs)


def test_no_baskets(spark):
    assert frequent_pairs(spark.createDataFrame([], "o int, p int"), "o", "p", 0.01).count() == 0


def test_laws(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines, total = reports.sales_count(spark, folder).first()[0], reports.sales_total(spark, folder).first()[0]
    segments = behaviour.sales_by_segment_then_and_now(spark, folder).collect()
    assert (sum(r["count"] for r in segments), sum(r.SUM_TOTAL for r in segments)) == (lines, total)
    outside = sum(r["lines"] for r in reports.orders_outside_calendar(spark, folder).collect())
    series = behaviour.daily_sales_series(spark, folder).collect()
    assert sum(r["count"] for r in series) == lines - outside
    assert len({r.fecha for r in series}) == (series[-1].fecha - series[0].fecha).days + 1
    cohorts = behaviour.customer_retention(spark, folder).collect()
    assert {r.retention for r in cohorts if r.months_since == 0} == {1.0}
    assert behaviour.products_bought_together(spark, folder).count() > 0
