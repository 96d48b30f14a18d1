"""Conversions of raw text fields."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.convert import base_name, date_key, to_day, to_decimal, to_int, to_money


def values(spark, rows, expr):
    df = spark.createDataFrame([(r,) for r in rows], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_to_int(spark):
    rows = ["12", " 12 ", "007", "+5", "-7", "2.0", "1e2", "C-123", "", None, "2147483648"]
    assert values(spark, rows, to_int) == [12, 12, 7, 5, -7, None, None, None, None, None, None]


def test_to_money_rounds_half_up(spark):
    rows = ["0.004", "0.005", "9.995", "-0.1", "1e2", "abc", "99999999.995", " 3.5", None]
    assert values(spark, rows, to_money) == [
        Decimal("0.00"), Decimal("0.01"), Decimal("10.00"), Decimal("-0.10"), None, None,
        None, Decimal("3.50"), None]


def test_discount(spark):
    rows = ["1.004", "15", "-0.1", "x"]
    got = values(spark, rows, lambda c: to_decimal(c, 5, 2))
    assert got == [Decimal("1.00"), Decimal("15.00"), Decimal("-0.10"), None]


def test_to_day(spark):
    rows = ["2024-02-29", "2024-02-30", "2024-6-1", " 2024-01-05", "31/12/2024", "2099-01-01"]
    assert values(spark, rows, to_day) == [dt.date(2024, 2, 29), None, None, None, None,
                                           dt.date(2099, 1, 1)]


def test_keys_and_names(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29), "landing/a/b.csv")], "d date, p string")
    r = df.select(date_key("d").alias("k"), base_name("p").alias("n")).collect()[0]
    assert (r.k, r.n) == (20240229, "b.csv")
