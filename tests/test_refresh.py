"""Gold refresh, the dashboard snapshot and the delivery gate of the load."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from strata.plans import queries, reports
from strata.plans.retail import gold_from_folder


def test_dashboard_refresh_equals_reports(spark, data_root):
    folder = f"{data_root}/sf0.01"
    long_form = queries.dashboard_refresh(spark, folder).collect()
    model = reports.sales_model(gold_from_folder(spark, folder))
    want = set()
    for name, fn in reports.DASHBOARD.items():
        for r in fn(model).collect():
            d = r.asDict()
            measures = [m for m in ("count", "share", "SUM_TOTAL", "SUM_QTY") if m in d]
            groups = {k: v for k, v in d.items() if k not in measures}
            for m in measures:
                value = None if d[m] is None else round(float(d[m]), 6)
                want.add((name, tuple(sorted((k, str(v)) for k, v in groups.items())), m, value))
    got = set()
    for r in long_form:
        groups = json.loads(r.group_key) if r.group_key else {}
        got.add((r.report, tuple(sorted((k, str(v)) for k, v in groups.items())), r.measure,
                 None if r.value is None else round(r.value, 6)))
    norm = {(a, tuple((k, v.replace("None", "null")) for k, v in b), c, d)
            for a, b, c, d in want}
    got = {(a, tuple((k, v.replace("None", "null")) for k, v in b), c, d)
           for a, b, c, d in got}
    # JSON leaves out NULL group values; compare on the non-null ones.
    strip = {(a, tuple(kv for kv in b if kv[1] != "null"), c, d) for a, b, c, d in norm}
    assert got == strip
