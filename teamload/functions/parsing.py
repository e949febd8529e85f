"""Parsing of typed text: dates and numbers as request forms send them.

All functions build Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date is a four-digit year, a one- or two-digit month and day, hyphen-joined,
# nothing before or after. ``try_to_date`` alone also takes a three-digit month,
# so the shape is checked first; impossible dates such as 2024-02-30 give null.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# An integer: optional sign and decimal digits, surrounding blanks allowed.
INTEGER_SHAPE = r"^\s*([+-]?[0-9]+)\s*$"

# A float: optional sign, digits with an optional point and fraction and an
# optional exponent, or NaN or Infinity; surrounding blanks allowed.
FLOAT_SHAPE = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?|NaN|Infinity))\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Strict year-month-day text to DateType; null when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def parse_long(c: Column | str) -> Column:
    """Integer text to a 64-bit integer; null for '12.5', '1_000', '1e3', '' or overflow."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_SHAPE), F.regexp_extract(c, INTEGER_SHAPE, 1).try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """Float text to a double; null when it is not a number."""
    c = _col(c)
    return F.when(c.rlike(FLOAT_SHAPE), F.regexp_extract(c, FLOAT_SHAPE, 1).try_cast("double"))


def is_blank(c: Column | str) -> Column:
    """Absent (null) or sent empty (''); whitespace and '0' count as present."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))
