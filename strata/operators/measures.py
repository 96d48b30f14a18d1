"""Named measures over a star schema, evaluated with pre-aggregation.

A :class:`Measure` is decomposable: a partial aggregate computed at fact grain
and a merge that combines partials. :meth:`StarModel.summarize` joins only the
dimensions its grouping needs. Bounded ones (the calendar) are joined first, by
broadcast, so the fact is grouped by month rather than by day. One large
dimension is joined after the fact has been grouped by its key: a hot key (one
customer with a large share of the lines) is collapsed on every map task before
the join. Two or more are joined before grouping, since pairs of their keys are
nearly as many as the fact's rows and grouping by them would gain nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A named decomposable aggregate."""

    name: str
    partial: Callable[[], Column]
    merge: Callable[[Column], Column]

    def direct(self) -> Column:
        return self.partial().alias(self.name)


def count_measure(name: str = "count") -> Measure:
    """Number of rows; 0 on empty input."""
    return Measure(name, lambda: F.count(F.lit(1)),
                   lambda p: F.coalesce(F.sum(p), F.lit(0)).cast("bigint"))


def sum_measure(name: str, column: str, result_type: str | None = None) -> Measure:
    """Sum of a column; NULL when no value is present."""
    def cast(x: Column) -> Column:
        return x.cast(result_type) if result_type else x
    return Measure(name, lambda: cast(F.sum(F.col(column))), lambda p: cast(F.sum(p)))


@dataclass
class Dimension:
    """A dimension joined to the fact by ``fact_key`` = ``key``.

    ``attributes`` maps exposed names to the dimension's columns.
    ``bounded`` marks a dimension whose size is fixed independent of the data
    (such as a calendar), which is broadcast; others are left to AQE, which
    broadcasts them only when their measured size is under its threshold.
    """

    name: str
    df: DataFrame
    key: str
    fact_key: str
    attributes: dict[str, str]
    bounded: bool = False

    def joined_to(self, rows: DataFrame, wanted: list[str]) -> DataFrame:
        cols = [F.col(self.key).alias(f"_dk_{self.name}")] + [
            F.col(self.attributes[a]).alias(a) for a in wanted]
        dim = self.df.select(*cols)
        if self.bounded:
            dim = F.broadcast(dim)
        out = rows.join(dim, rows[self.fact_key] == dim[f"_dk_{self.name}"], "left")
        return out.drop(f"_dk_{self.name}")


@dataclass
class StarModel:
    """A fact DataFrame with its dimensions: a semantic dataset."""

    fact: DataFrame
    dimensions: list[Dimension] = field(default_factory=list)

    def dimension_of(self, column: str) -> Dimension | None:
        for d in self.dimensions:
            if column in d.attributes:
                return d
        return None

    def widened(self, columns: list[str] | None = None) -> DataFrame:
        """Fact rows widened with dimension attributes (only the dimensions
        that supply a requested column are joined)."""
        wanted = columns or (list(self.fact.columns) + [
            a for d in self.dimensions for a in d.attributes])
        rows = self.fact
        for d in self.dimensions:
            attrs = [a for a in d.attributes if a in wanted]
            if attrs:
                rows = d.joined_to(rows, attrs)
        return rows.select(*wanted)

    def summarize(self, by: list[str | tuple[str, Column | str, list[str]]],
                  measures: list[Measure]) -> DataFrame:
        """Evaluate ``measures`` grouped by ``by``.

        Each ``by`` item is a column name of the dataset or a tuple
        ``(alias, expression, columns it reads)``, the expression a Column or
        SQL text. With no ``by``, one row. NULL forms its own group.
        """
        groups: list[tuple[str, Column, list[str]]] = []
        for b in by:
            if isinstance(b, str):
                groups.append((b, F.col(b), [b]))
            else:
                alias, e, cols = b
                groups.append((alias, F.expr(e) if isinstance(e, str) else e, cols))
        used = [c for _, _, cols in groups for c in cols]
        dims = [d for d in self.dimensions if any(c in d.attributes for c in used)]
        if not dims:
            out = self.fact.groupBy(*[e.alias(a) for a, e, _ in groups])
            return out.agg(*[m.direct() for m in measures])
        large = [d for d in dims if not d.bounded]
        rows = self.fact
        for d in dims:
            if d.bounded or len(large) > 1:
                rows = d.joined_to(rows, [a for a in d.attributes if a in used])
        if len(large) != 1:
            return rows.groupBy(*[e.alias(a) for a, e, _ in groups]).agg(*[m.direct() for m in measures])
        last = large[0]
        waits = [any(c in last.attributes for c in cols) for _, _, cols in groups]
        ready = [e.alias(f"_g_{i}") for i, (_, e, _) in enumerate(groups) if not waits[i]]
        carried = dict.fromkeys([last.fact_key] + [
            c for wait, (_, _, cols) in zip(waits, groups) if wait
            for c in cols if c not in last.attributes])
        pre = rows.groupBy(*ready, *carried).agg(
            *[m.partial().alias(f"_p_{i}") for i, m in enumerate(measures)])
        pre = last.joined_to(pre, [a for a in last.attributes if a in used])
        out = pre.groupBy(*[(e if waits[i] else F.col(f"_g_{i}")).alias(a)
                            for i, (a, e, _) in enumerate(groups)])
        return out.agg(*[m.merge(F.col(f"_p_{i}")).alias(m.name)
                         for i, m in enumerate(measures)])


def share_of_total(df: DataFrame, value: str, within: list[str] | None = None,
                   name: str = "share") -> DataFrame:
    """Add ``name`` = value / sum(value) over the rows with the same ``within``
    values (all rows when empty); NULL when that sum is 0 or NULL.

    The total of all rows is a scalar subquery over the aggregate, so no task
    receives every group.
    """
    if within:
        total = F.sum(F.col(value)).over(Window.partitionBy(*within))
    else:
        total = df.agg(F.sum(value)).scalar()
    share = F.try_divide(F.col(value).cast("double"), total.cast("double"))
    return df.withColumn(name, share)


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based position.

    The sort is a per-partition top-k merged on one task (k rows per input
    partition), so it never sorts the whole input."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w))
