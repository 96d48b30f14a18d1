"""Row predicates for quality rules.

Each returns a boolean Column; a NULL input gives NULL, which a rule treats
as a violation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(c) -> Column:
    """Presence test."""
    return _col(c).isNotNull()


def one_of(c, values: list) -> Column:
    """Case-sensitive membership."""
    return _col(c).isin(*values)


def matches(c, pattern: str) -> Column:
    """Java regular-expression search; anchor the pattern for a full match."""
    return _col(c).rlike(pattern)


def positive(c) -> Column:
    return _col(c) > 0


def non_negative(c) -> Column:
    return _col(c) >= 0


def in_range(c, lo, hi) -> Column:
    """Inclusive range."""
    return _col(c).between(lo, hi)
