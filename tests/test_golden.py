"""The hand-worked rows from tests/fixtures.py through silver, gold and reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from strata.plans import reports
from strata.plans.audits import rule_counts
from strata.plans.retail import Gold, Silver
from tests.fixtures import golden_bronze


@pytest.fixture(scope="module")
def layers(spark):
    bronze = golden_bronze(spark)
    silver = Silver.from_bronze(bronze)
    gold = Gold.from_silver(spark, silver)
    return bronze, silver, gold


def test_silver(layers):
    _, s, _ = layers
    assert sorted(r.customer_id for r in s.clientes.collect()) == [1, 1, 2, 5]
    prods = s.productos.collect()
    assert len(prods) == 5
    assert {r.precio_unitario for r in prods if r.product_id == 11} == {Decimal("10.00")}
    assert sorted(r.order_id for r in s.pedidos.collect()) == [100, 101, 102, 103, 106]
    assert s.detalle_pedidos.count() == 12


def test_dimensions(layers):
    _, _, g = layers
    cust = {r.customer_id: (r.ciudad, r.segmento) for r in g.dim_cliente.collect()}
    assert cust == {1: ("Cusco", "Premium"), 2: ("Quito", "Retail"), 5: ("Lima", "Premium")}
    assert sorted(r.product_id for r in g.dim_producto.collect()) == [10, 11]
    cal = g.dim_fecha
    assert cal.count() >= 18628
    first = cal.where("date_id = 20000101").collect()[0]
    assert (first.semana, first.nombre_dia, first.dia_semana, first.dia_anio) == \
        (52, "Saturday", 7, 1)
    leap = cal.where("date_id = 20240229").collect()[0]
    assert (leap.trimestre, leap.mes, leap.dia, leap.dia_anio) == (1, 2, 29, 60)


def test_fact(layers):
    _, _, g = layers
    assert sorted(r.order_item_id for r in g.fact_ventas.collect()) == [1, 2, 3, 4]
    row = g.fact_ventas.where("order_item_id = 1").collect()[0]
    assert (row.customer_key, row.product_key, row.date_key) == (1, 10, 20240115)


def test_dashboard(layers):
    _, _, g = layers
    m = reports.sales_model(g)
    d1 = {r.canal_venta: r["count"] for r in reports.lines_by_channel_report(m).collect()}
    assert d1 == {"web": 3, "tienda": 1}
    d2 = {(r.canal_venta, r.estado_pedido): (r.SUM_TOTAL, round(r.share, 6))
          for r in reports.status_mix_by_channel_report(m).collect()}
    assert d2 == {("web", "completado"): (Decimal("2040.00"), 0.985507),
                  ("web", "en_proceso"): (Decimal("30.00"), 0.014493),
                  ("tienda", "cancelado"): (Decimal("15.00"), 1.0)}
    d3 = {(r.mes, r.segmento): r.SUM_TOTAL
          for r in reports.monthly_sales_by_segment_report(m).collect()}
    assert d3 == {(dt.date(2024, 1, 1), "Premium"): Decimal("2040.00"),
                  (dt.date(2024, 2, 1), "Retail"): Decimal("15.00"),
                  (None, "Premium"): Decimal("30.00")}
    d4 = [(r.categoria, r.subcategoria, r["count"])
          for r in reports.lines_by_category_report(m).collect()]
    assert d4 == [(None, None, 1), ("Home", "Kitchen", 2), ("Tech", "Computers", 1)]
    assert reports.units_sold_report(m).collect()[0].SUM_QTY == 9
    assert reports.sales_count_report(m).collect()[0]["count"] == 4
    assert reports.sales_total_report(m).collect()[0].SUM_TOTAL == Decimal("2085.00")


def test_empty_totals(spark, layers):
    _, _, g = layers
    empty = Gold(g.dim_cliente, g.dim_producto, g.dim_fecha, g.fact_ventas.limit(0))
    m = reports.sales_model(empty)
    assert reports.sales_count_report(m).collect()[0]["count"] == 0
    assert reports.sales_total_report(m).collect()[0].SUM_TOTAL is None
    assert reports.units_sold_report(m).collect()[0].SUM_QTY is None


def test_rule_counts(layers):
    b, _, _ = layers
    got = {(r.table_name, r.rule_name): r.violations for r in rule_counts(b).collect()}
    assert len(got) == 19
    assert got[("clientes", "pattern_email")] == 2
    assert got[("clientes", "category_segmento")] == 1
    assert got[("clientes", "customer_id_not_null")] == 1
    assert got[("pedidos", "valid_estado_pedido")] == 1
    assert got[("pedidos", "valid_fecha_pedido")] == 1
    assert got[("dim_producto", "precio_unitario_positive")] == 1
    assert got[("dim_producto", "stock_actual_non_negative")] == 1
    assert got[("fact_ventas", "cantidad_positive")] == 1
    assert got[("fact_ventas", "precio_unitario_positive")] == 1
    assert got[("fact_ventas", "valid_descuento")] == 2
    assert got[("fact_ventas", "total_pedido_non_negative")] == 1
    assert got[("fact_ventas", "valid_customer_id")] == 1
    assert got[("fact_ventas", "valid_product_id")] == 1
    assert got[("productos", "product_id_not_null")] == 0
