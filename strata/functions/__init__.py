"""Column expressions used across the layers."""

from strata.functions.convert import (
    base_name,
    date_key,
    month_start,
    to_day,
    to_decimal,
    to_int,
    to_money,
    trim_spaces,
)
from strata.functions.predicates import (
    in_range,
    matches,
    non_negative,
    not_null,
    one_of,
    positive,
)

__all__ = [
    "in_range",
    "matches",
    "non_negative",
    "not_null",
    "one_of",
    "positive",
    "base_name",
    "date_key",
    "month_start",
    "to_day",
    "to_decimal",
    "to_int",
    "to_money",
    "trim_spaces",
]
