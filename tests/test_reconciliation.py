"""Missing lines and revisions on a few made-up rows worked out by hand, and the
column profile against plain counting."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from strata.plans import audits, reconciliation
from strata.plans.retail import BRONZE_TABLES, FEED_COLUMNS, FEEDS

NUMBER = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*")
READABLE = {
    **dict.fromkeys(["customer_id", "product_id", "order_id", "order_item_id", "cantidad", "stock_actual"],
                    lambda v: re.fullmatch(r"\s*[+-]?\d+\s*", v)),
    **dict.fromkeys(["precio_unitario", "total_pedido"], NUMBER.fullmatch),
    "descuento": lambda v: NUMBER.fullmatch(v) and abs(float(v)) < 999.995,
    **dict.fromkeys(["fecha_registro", "fecha_pedido"], lambda v: re.fullmatch(r"\d{4}-\d\d-\d\d", v)
                    and not pd.isna(pd.to_datetime(v, errors="coerce"))),
}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Made-up feeds: (values, rescued content, day of landing)."""
    jan, feb, mar = (dt.datetime(2024, m, 10) for m in (1, 2, 3))
    rows = {
        "clientes": [(["1", "a", "b", "a@b.com", "c", "ES", "2024-01-01", "Retail"], None, jan),
                     (["2", "a", "b", "no mail", "c", "ES", "2024-01-01", "Retail"], None, jan),
                     (["3", "a", "b", "c@b.com", "c", "ES", "2024-01-01", "Premium"], None, mar)],
        "productos": [(["7", "p", "k", "s", "5.00", "q", "1"], None, jan),
                      (["8", "p", "k", "s", "5.00", "q", "1"], '{"x":"y"}', jan)],
        "pedidos": [(["10", "1", "2024-01-05", "web", "completado", "20.00"], None, jan),
                    (["11", "2", "2024-01-05", "web", "completado", "20.00"], None, jan),
                    (["12", "9", "2024-01-05", "web", "completado", "-1"], None, jan),
                    (["13", "1", "2024-01-05", "web", "lost", "20.00"], None, jan),
                    (["14", "9", "2024-01-05", "web", "completado", "20.00"], None, jan),
                    (["14", "3", "2024-01-06", "web", "completado", "30.00"], None, feb)],
        "detalle_pedidos": [(["1", " 10", "7", "2", "5.00", "0.1"], None, jan),
                            (["2", "10", "8", "0", None, "3"], None, jan),
                            (["3", "11", "7", "1", "5.00", "0"], None, jan),
                            (["4", "12", "6", "1", "5.00", "0"], None, jan),
                            (["5", "13", "7", "1", "5.00", "0"], None, jan),
                            (["6", "99", "7", "1", "5.00", "0"], None, jan),
                            (["7", "14", "7", "1", "5.00", "0"], None, jan),
                            (["8", "10", "7", "1", "5.00", "0"], '{"x":"y"}', jan),
                            (["9", "10", "7", "1", "5.00", "0"], None, feb)]}
    folder = str(tmp_path_factory.mktemp("feeds"))
    for feed, some in rows.items():
        schema = ", ".join(f"{c} string" for c in [*FEED_COLUMNS[feed], "_rescued_data", "landing_file"])
        spark.createDataFrame([(*values, rescued, f"{feed}.x", landed) for values, rescued, landed in some],
                              schema + ", landed_at timestamp").write.parquet(f"{folder}/{BRONZE_TABLES[feed]}.parquet")
    return folder


def test_reasons_of_missing_lines(spark, small):
    got = {r.order_item_id: (r.order_id, r.reasons) for r in reconciliation.missing_sales_lines(spark, small).collect()}
    assert got == {
        "2": ("10", ["cantidad_positive", "precio_unitario_positive", "product_rejected", "valid_descuento"]),
        "3": ("11", ["customer_rejected"]),
        "4": ("12", ["customer_unknown", "product_unknown", "total_pedido_non_negative"]),
        "5": ("13", ["order_rejected"]),
        "6": ("99", ["order_unknown"]),
        "8": ("10", ["rescued"])}  # 7 is sold through the second copy of its order


def test_revisions_of_one_month(spark, small):
    got = sorted(tuple(r) for r in reconciliation.monthly_sales_revisions(spark, small).collect())
    month = dt.date(2024, 1, 1)
    assert got == [(dt.date(2024, 1, 1), month, 1, Decimal(20), Decimal(20)),
                   (dt.date(2024, 2, 1), month, 2, Decimal(40), Decimal(20)),
                   (dt.date(2024, 3, 1), month, 3, Decimal(70), Decimal(30))]  # customer 3 arrived


def test_order_totals(spark, small):
    got = {(r.order_id, r.total_pedido): tuple(r)[2:]
           for r in reconciliation.order_total_reconciliation(spark, small).collect()}
    assert got[10, Decimal(20)] == (3, 1, Decimal(14), Decimal(6))
    assert got[14, Decimal(30)] == (1, 0, Decimal(5), Decimal(25))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_profile_against_counting(spark, data_root, name):
    folder, want = f"{data_root}/{name}", set()
    for feed in FEEDS:
        raw = spark.read.parquet(f"{folder}/{BRONZE_TABLES[feed]}.parquet")
        rows = raw.drop("_rescued_data", "landing_file", "landed_at").collect()
        for column in rows[0].asDict():
            counts = Counter(r[column] for r in rows if r[column] is not None)
            top = min(counts.items(), key=lambda x: (-x[1], x[0]), default=(None, 0))
            readable = READABLE.get(column, lambda v: True)
            want.add((feed, column, len(rows), len(rows) - counts.total(), len(counts),
                      min(map(len, counts), default=None), max(map(len, counts), default=None), *top,
                      sum(n for v, n in counts.items() if not readable(v))))
    got = [tuple(r) for r in audits.feed_profile(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_profile_of_empty_feeds(spark, small, tmp_path):
    for table in BRONZE_TABLES.values():
        spark.read.parquet(f"{small}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    got = audits.feed_profile(spark, str(tmp_path)).collect()
    assert len(got) == sum(map(len, FEED_COLUMNS.values()))
    assert {tuple(r)[2:] for r in got} == {(0, 0, 0, None, None, None, 0, 0)}
