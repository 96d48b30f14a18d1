"""Laws between queries, brute-force checks of the per-key operators, and
the shape of the report plans."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.operators.dimensional import greatest_per_key
from strata.plans import audits, reports
from strata.plans.retail import gold_from_folder


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def model(spark, folder):
    return reports.sales_model(gold_from_folder(spark, folder))


def test_dashboard_totals_agree(model):
    total = reports.sales_count_report(model).collect()[0]["count"]
    amount = reports.sales_total_report(model).collect()[0].SUM_TOTAL
    assert sum(r["count"] for r in reports.lines_by_channel_report(model).collect()) == total
    assert sum(r["count"] for r in reports.lines_by_category_report(model).collect()) == total
    assert sum(r.SUM_TOTAL for r in reports.status_mix_by_channel_report(model).collect()) \
        == amount
    assert sum(r.SUM_TOTAL for r in reports.monthly_sales_by_segment_report(model).collect()) \
        == amount
    assert abs(sum(r.share for r in reports.lines_by_channel_report(model).collect()) - 1) < 1e-9


def test_dimension_keys_unique(spark, folder):
    g = gold_from_folder(spark, folder)
    for df, key in ((g.dim_cliente, "customer_id"), (g.dim_producto, "product_id"),
                    (g.dim_fecha, "date_id")):
        assert df.count() == df.select(key).distinct().count()


def test_validation_summary_law(spark, folder):
    for r in audits.silver_validation_summary(spark, folder).collect():
        assert r.input_rows == r.rescued_rows + r.dropped_rows + r.kept_rows


def test_violations_by_file_sum_to_rule_counts(spark, folder):
    counts = {(r.table_name, r.rule_name): r.violations
              for r in audits.quality_rule_counts(spark, folder).collect()}
    per_file = {}
    for r in audits.rule_violations_by_file(spark, folder).collect():
        per_file[(r.table_name, r.rule_name)] = per_file.get(
            (r.table_name, r.rule_name), 0) + r.violations
    for key, n in per_file.items():
        assert counts[key] == n


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_reports_join_only_needed_dimensions(model):
    for fn in (reports.lines_by_channel_report, reports.status_mix_by_channel_report,
               reports.units_sold_report, reports.sales_count_report,
               reports.sales_total_report):
        plan = plan_text(fn(model))
        assert "Generate" not in plan          # no calendar
        assert "SortAggregate" not in plan     # no customer or product dimension
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = plan_text(reports.monthly_sales_by_segment_report(model))
    assert "Generate" in plan and "CartesianProduct" not in plan


def test_scans_are_pruned_and_filtered(model):
    plan = plan_text(reports.lines_by_channel_report(model))
    assert "PushedFilters: [IsNull(_rescued_data)]" in plan
    assert "landed_at" not in plan.split("ReadSchema")[1].split("\n")[0]


rows = st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 2)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é"]))),
                min_size=1, max_size=25)


@settings(max_examples=25, deadline=None)
@given(rows)
def test_greatest_per_key_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "k int, d int, s string")
    got = sorted(tuple(r) for r in greatest_per_key(df, ["k"], ["d"]).collect())

    def rank(r):
        return ((r[1] is not None, r[1] or 0), (r[2] is not None, r[2] or ""))
    best = {}
    for r in data:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    assert got == sorted(best.values())


money_text = st.one_of(st.decimals(min_value=-10**6, max_value=10**6, places=3,
                                   allow_nan=False, allow_infinity=False).map(str),
                       st.sampled_from(["", "abc", "1e2", " 3.5 ", "+1.25", ".5", "7."]))


@settings(max_examples=20, deadline=None)
@given(st.lists(money_text, min_size=1, max_size=20))
def test_money_matches_python(spark, texts):
    from pyspark.sql import functions as F
    from strata.functions.convert import to_money
    import re
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(to_money(F.col("x"))).collect()]
    want = []
    for t in texts:
        if re.fullmatch(r"\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*", t):
            v = Decimal(t.strip()).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
            want.append(v if abs(v) < Decimal("1e8") else None)
        else:
            want.append(None)
    assert got == want


int_text = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.tuples(st.sampled_from(["", " ", "  ", "\t"]),
              st.integers(min_value=-999, max_value=999).map(str),
              st.sampled_from(["", " ", ".0", "e1", "x"])).map("".join),
    st.sampled_from(["", "+7", "007", "C-123", "1.5", " - 3"]))


@settings(max_examples=20, deadline=None)
@given(st.lists(int_text, min_size=1, max_size=20))
def test_int_matches_python(spark, texts):
    import re
    from pyspark.sql import functions as F
    from strata.functions.convert import to_int
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(to_int(F.col("x"))).collect()]
    want = []
    for t in texts:
        s = t.strip()
        ok = re.fullmatch(r"[+-]?[0-9]+", s) and -(2**31) <= int(s) < 2**31
        want.append(int(s) if ok else None)
    assert got == want
