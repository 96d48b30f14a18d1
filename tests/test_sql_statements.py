"""Each exact query equals its plain-SQL statement, evaluated by DuckDB over
the same Parquet tables (the bronze tables, the manifest and the listing)."""

from __future__ import annotations

import duckdb
import pytest

from strata.plans import audits, behaviour, queries, reconciliation, reports
from strata.plans.sql_statements import statement
from tests.conftest import as_multiset

TABLES = ["clientes_raw", "productos_raw", "pedidos_raw", "detalle_pedidos_raw",
          "expected_files", "landing_files"]

QUERY_FUNCTIONS = {
    **{n: getattr(reports, n) for n in (
        "sales_star", "lines_by_channel", "status_mix_by_channel", "monthly_sales_by_segment",
        "lines_by_category", "units_sold", "sales_count", "sales_total", "customers_by_segment",
        "days_by_quarter", "products_by_category", "sales_summary", "sales_by_country",
        "sales_by_supplier", "quarterly_sales_by_category", "sales_by_weekday",
        "channel_share_by_month", "status_by_segment", "order_level_sales_total",
        "top_products_by_units", "top_customers_by_sales", "products_removed_with_sales",
        "orders_outside_calendar", "customer_registration_cohorts",
        "sales_by_payment_method", "customer_summary", "product_summary", "sales_value_subtotals")},
    **{n: getattr(reconciliation, n) for n in (
        "order_total_reconciliation", "missing_sales_lines", "monthly_sales_revisions")},
    **{n: getattr(behaviour, n) for n in (
        "dim_customer_history", "sales_by_segment_then_and_now", "products_bought_together",
        "customer_retention", "daily_sales_series")},
    **{n: getattr(audits, n) for n in (
        "quality_rule_counts", "rule_violations_by_file", "quarantine_rejected_rows",
        "silver_validation_summary", "duplicate_order_deliveries", "duplicate_product_rows",
        "customer_version_ties", "customer_segment_changes", "late_arriving_orders",
        "late_arriving_customers", "orphan_order_lines", "lineage_trace_fact_lines",
        "ingest_rescued_rows", "bronze_file_lineage", "ingest_schema_drift",
        "landing_missing_files", "landing_unexpected_files", "quarantine_by_reason")},
}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


# Queries that read no product, order or line silver table, so they run on
# the odd rows; every other query must stop there, because some product,
# order and line rows lack an id and those tables' fail rules abort the update.
RUNS_ON_ODD = {
    "dim_customer", "dim_customer_history", "dim_calendar", "customers_by_segment",
    "customer_summary", "days_by_quarter", "customer_registration_cohorts", "customer_version_ties",
    "customer_segment_changes", "quality_rule_counts", "rule_violations_by_file",
    "quarantine_rejected_rows", "silver_validation_summary", "ingest_rescued_rows",
    "bronze_file_lineage", "ingest_schema_drift", "landing_missing_files",
    "landing_unexpected_files", "quarantine_by_reason",
}
FAIL_RULES = ("product_id_not_null", "order_id_not_null", "customer_id_not_null",
              "order_item_id_not_null")


@pytest.mark.parametrize("name", sorted(QUERY_FUNCTIONS))
def test_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    if name in RUNS_ON_ODD:
        got = QUERY_FUNCTIONS[name](spark, folder).collect()
        assert as_multiset(got) == as_multiset(duck(folder, statement(name)))
    else:
        with pytest.raises(Exception) as err:
            QUERY_FUNCTIONS[name](spark, folder).collect()
        assert any(rule in str(err.value) for rule in FAIL_RULES)


def test_lines_by_category_order(spark, data_root):
    rows = reports.lines_by_category(spark, f"{data_root}/sf0.01").collect()
    cats = [r.categoria for r in rows]
    assert cats == sorted(cats, key=lambda c: (c is not None, c or ""))
