"""Text-to-type conversions for raw feed fields.

Raw feeds deliver every field as text. These expressions type them without
ever failing a whole job on one bad value: text that does not read cleanly
becomes NULL, and the quality rules decide what happens to the row.
All are built-in Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. No exponent, no thousands separators.
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$"
# An ISO calendar date written exactly as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters only; case and tabs stay."""
    return F.trim(_col(c))


def to_int(c) -> Column:
    """Base-10 32-bit integer from text with surrounding white space removed.

    NULL for anything else: fractions such as ``2.0``, exponents, letters,
    empty text or values outside the 32-bit range.
    """
    return _col(c).try_cast("int")


def to_decimal(c, precision: int, scale: int) -> Column:
    """Decimal(precision, scale) from a plain decimal number, rounded half up.

    NULL when the text is not a plain decimal number or does not fit.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(DecimalType(precision, scale)))


def to_money(c) -> Column:
    """Money amount: decimal(10,2), rounded half up (0.004 gives 0.00)."""
    return to_decimal(c, 10, 2)


def to_day(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text written exactly as yyyy-MM-dd naming a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, fmt))


def date_key(c) -> Column:
    """Integer key yyyymmdd of a date, e.g. 20240229."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_start(c) -> Column:
    """First day of the month of a date, as a date (time-zone independent)."""
    return F.trunc(_col(c), "month")


def base_name(c) -> Column:
    """Text after the last slash of a path."""
    return F.substring_index(_col(c), "/", -1)
