"""Named data-quality rules that drop rows or stop an update.

A :class:`Rule` is a name, a boolean column that is true for a good row and an
action. ``drop`` rules discard violating rows; ``fail`` rules abort the update
with an error naming the rule. A NULL predicate counts as a violation.

:func:`enforce` evaluates all rules in one expression:
``CASE WHEN fail-rule-1 violated THEN raise_error(..) ... ELSE all drop rules
pass END``. Fail rules are tested first, so a row breaking a fail rule and a
drop rule fails the update. Catalyst may push a caller's later filter below a
plain filter and skip the error for a row it excludes, and could copy a check
in a filter condition onto another table through a join key, so the check is
computed as a column below an ``observe`` barrier and only the boolean result
is filtered. An optional :class:`~pyspark.sql.Observation` counts violations
per rule. On a stream, a failing micro-batch commits nothing.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

DROP = "drop"
FAIL = "fail"

_barrier_ids = itertools.count()


@dataclass(frozen=True)
class Rule:
    """A named row predicate.

    ``check`` is a SQL expression, a Column, or a function returning a Column
    (so rules can be declared before any session exists)."""

    name: str
    check: Column | str | Callable[[], Column]
    action: str = DROP

    def predicate(self) -> Column:
        if isinstance(self.check, str):
            return F.expr(self.check)
        if callable(self.check) and not isinstance(self.check, Column):
            return self.check()
        return self.check

    def passes(self) -> Column:
        """True only when the predicate is true; NULL counts as a violation."""
        return F.coalesce(self.predicate(), F.lit(False))

    def violated(self) -> Column:
        return ~self.passes()


def _all_pass(rules: list[Rule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passes()
    return cond


def enforce(df: DataFrame, rules: list[Rule], *, table: str = "",
            observation: Observation | None = None) -> DataFrame:
    """Apply ``rules`` to ``df``: drop violating rows, fail on fail rules.

    Works unchanged on batch and streaming DataFrames. With ``observation``,
    per-rule violation counts (and the input row count as ``_rows``) are
    reported when the query runs, under the rule names.
    """
    fail_rules = [r for r in rules if r.action == FAIL]
    drop_rules = [r for r in rules if r.action == DROP]
    unknown = [r.name for r in rules if r.action not in (DROP, FAIL)]
    if unknown:
        raise ValueError(f"unknown rule action for {unknown}")
    if observation is not None:
        metrics = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(r.violated()).alias(r.name) for r in rules]
        df = df.observe(observation, *metrics)
    keep = _all_pass(drop_rules)
    if fail_rules:
        where = table + "." if table else ""
        cond = None
        for r in fail_rules:
            err = F.raise_error(F.lit(f"quality rule {where}{r.name} failed"))
            cond = F.when(r.violated(), err) if cond is None else cond.when(r.violated(), err)
        # The check is a projected column, not a filter condition, so the
        # optimizer never copies it onto other tables as an inferred
        # constraint; the observe node is a barrier that keeps later filters
        # from being pushed below it and skipping the check.
        checked = df.withColumn("_rule_ok", cond.otherwise(keep))
        checked = checked.observe(f"_rule_barrier_{next(_barrier_ids)}",
                                  F.count(F.lit(1)).alias("n"))
        return checked.filter(F.col("_rule_ok")).drop("_rule_ok")
    return df.filter(keep)


def violation_counts(df: DataFrame, rules: list[Rule], table: str) -> DataFrame:
    """One row per rule: table_name, rule_name, action, violations (bigint).

    One aggregation pass over ``df`` (partial aggregation on every task, one
    tiny shuffle), then the single result row is unpivoted; rules with no
    violation report 0.
    """
    if not rules:
        raise ValueError("no rules")
    aggs = [F.count_if(r.violated()).alias(f"v{i}") for i, r in enumerate(rules)]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(r.name).alias("rule_name"),
                        F.lit(r.action).alias("action"),
                        F.col(f"v{i}").cast("bigint").alias("violations"))
               for i, r in enumerate(rules)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def violations_long(df: DataFrame, rules: list[Rule], table: str,
                    keep: list[str] | None = None) -> DataFrame:
    """One row per (input row, violated rule) with ``rule_name``; for
    per-file or per-key breakdowns of violations."""
    keep = keep or []
    names = F.filter(
        F.array(*[F.when(r.violated(), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull())
    return (df.select(*keep, names.alias("_broken"))
              .select(*keep, F.lit(table).alias("table_name"),
                      F.explode("_broken").alias("rule_name")))


def broken_rules(rules: list[Rule]) -> Column:
    """Array of the names of the rules a row breaks, sorted ascending."""
    return F.array_sort(F.filter(
        F.array(*[F.when(r.violated(), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull()))
