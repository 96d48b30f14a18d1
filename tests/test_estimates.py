"""Approximate queries against brute-force exact answers, and the models."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.plans import forecasting, reports
from strata.plans.retail import Bronze, gold_from_folder, silver


def auc(pairs: list[tuple[float, float]]) -> float:
    """Area under the ROC curve by the rank-sum formula (ties averaged)."""
    ranked = sorted(pairs)
    ranks, i = [0.0] * len(ranked), 0
    while i < len(ranked):
        j = i
        while j + 1 < len(ranked) and ranked[j + 1][0] == ranked[i][0]:
            j += 1
        for k in range(i, j + 1):
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(1 for _, y in ranked if y == 1.0)
    neg = len(ranked) - pos
    rank_sum = sum(r for r, (_, y) in zip(ranks, ranked) if y == 1.0)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_buyers_within_5_percent(spark, folder):
    fact = gold_from_folder(spark, folder).fact_ventas.collect()
    exact, lines = {}, Counter()
    for r in fact:
        m = r.fecha_pedido.replace(day=1)
        exact.setdefault(m, set()).add(r.customer_key)
        lines[m] += 1
    got = reports.approx_distinct_buyers_by_month(spark, folder).collect()
    assert {r.mes for r in got} == set(exact)
    for r in got:
        assert r.lines == lines[r.mes]
        assert abs(r.buyers_estimate - len(exact[r.mes])) <= 0.05 * len(exact[r.mes])


def test_quantile_ranks_within_1_percent(spark, folder):
    orders = silver("pedidos", Bronze.read(spark, folder).pedidos).collect()
    by_channel = {}
    for r in orders:
        if r.total_pedido is not None:
            by_channel.setdefault(r.canal_venta, []).append(r.total_pedido)
    for r in reports.approx_order_total_quantiles(spark, folder).collect():
        vals = sorted(by_channel[r.canal_venta])
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, folder):
    fact = gold_from_folder(spark, folder).fact_ventas.select("product_key").collect()
    counts = Counter(r.product_key for r in fact)
    n = sum(counts.values())
    got = {r.product_id: r.lines_estimate
           for r in reports.heavy_hitter_products(spark, folder).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_cancellation_model_auc(spark, folder):
    scored = forecasting.order_cancellation_model(spark, folder)
    orders = silver("pedidos", Bronze.read(spark, folder).pedidos)
    held = orders.where(F.col("order_id") % 5 == 0)
    assert scored.count() == held.count()
    labels = held.groupBy("order_id").agg(
        F.max((F.col("estado_pedido") == "cancelado").cast("double")).alias("label"))
    pairs = [(r.score, r.label) for r in scored.join(labels, "order_id").collect()]
    assert all(0.0 <= s <= 1.0 for s, _ in pairs)
    assert auc(pairs) >= 0.6


def test_demand_forecast_shape(spark, folder):
    rows = forecasting.category_demand_forecast(spark, folder).collect()
    assert rows
    assert all(r.forecast_units >= 0 and r.months_used >= 1 for r in rows)
    assert len({r.forecast_month for r in rows}) == 1


def test_demand_forecast_matches_least_squares(spark, folder):
    """Brute force: monthly units per category over the calendar months, a
    least-squares line through the last 12 months, extended one month."""
    from strata.plans.reports import sales_model
    g = gold_from_folder(spark, folder)
    star = sales_model(g).widened(["fecha", "categoria", "cantidad"]).collect()
    monthly: dict = {}
    for r in star:
        if r.fecha is None:
            continue
        t = r.fecha.year * 12 + r.fecha.month
        key = (r.categoria, t)
        monthly[key] = monthly.get(key, 0) + r.cantidad
    t_last = max(t for _, t in monthly)
    want = {}
    for cat in {c for c, _ in monthly}:
        pts = [(t, u) for (c, t), u in monthly.items() if c == cat]
        if not pts:
            continue
        n = len(pts)
        mt = sum(t for t, _ in pts) / n
        mu = sum(u for _, u in pts) / n
        var = sum((t - mt) ** 2 for t, _ in pts)
        if var == 0:
            pred = mu
        else:
            slope = sum((t - mt) * (u - mu) for t, u in pts) / var
            pred = mu + slope * (t_last + 1 - mt)
        want[cat] = max(pred, 0.0)
    got = {r.categoria: r.forecast_units
           for r in forecasting.category_demand_forecast(spark, folder).collect()}
    assert set(got) == set(want)
    for cat, v in want.items():
        assert abs(got[cat] - v) <= 1e-6 * max(1.0, abs(v))
