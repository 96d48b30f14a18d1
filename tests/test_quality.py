"""Rule enforcement: drop, fail, precedence and optimizer safety."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from strata.operators.quality import DROP, FAIL, Rule, enforce, violation_counts

RULES = [Rule("id_present", "id IS NOT NULL", FAIL),
         Rule("status_ok", "status IN ('a', 'b')", DROP)]


def frame(spark):
    return spark.createDataFrame(
        [(1, "a", 5), (2, "z", 6), (None, "z", 7), (3, None, 8)], "id int, status string, v int")


def test_fail_rule_raises_and_names_the_rule(spark):
    with pytest.raises(Exception, match="id_present"):
        enforce(frame(spark), RULES, table="t").collect()


def test_fail_rule_survives_a_later_filter(spark):
    out = enforce(frame(spark), RULES, table="t").where(F.col("v") < 7)
    with pytest.raises(Exception, match="id_present"):
        out.collect()


def test_fail_rule_survives_pruning(spark):
    out = enforce(frame(spark), RULES, table="t").select("v")
    with pytest.raises(Exception, match="id_present"):
        out.collect()


def test_drop_rules_and_null_is_a_violation(spark):
    df = frame(spark).where("id IS NOT NULL")
    assert [r.id for r in enforce(df, RULES).collect()] == [1]


def test_observation_counts(spark):
    obs = Observation("t")
    df = frame(spark).where("id IS NOT NULL")
    enforce(df, RULES, observation=obs).collect()
    assert obs.get == {"_rows": 3, "id_present": 0, "status_ok": 2}


def test_violation_counts_include_zeros(spark):
    rows = {r.rule_name: r.violations for r in violation_counts(frame(spark), RULES, "t").collect()}
    assert rows == {"id_present": 1, "status_ok": 3}


def test_fail_check_is_not_copied_through_a_join(spark):
    # A keys table whose rows with a NULL key are dropped by a drop rule must
    # not trip another table's fail rule on the same key column.
    keys = spark.createDataFrame([(1,), (None,)], "k int")
    keys = enforce(keys, [Rule("k_present", "k IS NOT NULL", DROP)])
    facts = spark.createDataFrame([(1, 10), (2, 20)], "k int, x int")
    facts = enforce(facts, [Rule("fk_present", "k IS NOT NULL", FAIL)])
    assert facts.join(keys, "k").count() == 1
