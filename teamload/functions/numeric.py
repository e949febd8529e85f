"""Rounding, spans and the date-driven project lifecycle, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from teamload.functions.parsing import _col


def round2(c: Column | str) -> Column:
    """Round to two decimals by the exact binary value of the double.

    ``format_number`` rounds the exact binary expansion half to even, which is
    what Python's ``round(x, 2)`` does, the rule stored workloads follow: 2.675 is stored just below
    the half and gives 2.67. ``round``/``bround`` round the decimal shortest
    representation instead and disagree on such values. Grouping commas are
    removed before reading the text back as a double.
    """
    c = _col(c)
    finite = ~(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return F.when(finite, F.regexp_replace(F.format_number(c, 2), ",", "").cast("double")).otherwise(c)


def round0(c: Column | str) -> Column:
    """Round to an integer, exact halves to the even neighbour; null beyond 64 bits."""
    return F.bround(_col(c), 0).try_cast("bigint")


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Whole days from start to end, as a 64-bit integer (negative if end precedes start)."""
    return F.datediff(_col(end), _col(start)).cast("bigint")


def capacity_weeks(start: Column | str, end: Column | str) -> Column:
    """Weeks of a closed date range: (end - start + 1) / 7, in doubles."""
    return (day_diff(end, start) + F.lit(1)).cast("double") / F.lit(7.0)


def initial_status(start: Column, end: Column, as_of: Column) -> tuple[Column, Column]:
    """Status and countdown a new project gets on ``as_of``.

    planned before the start (countdown to the start), active within the range
    (countdown to the end), finished after it (0).
    """
    status = (
        F.when(as_of < start, F.lit("planned"))
        .when(as_of <= end, F.lit("active"))
        .otherwise(F.lit("finished"))
    )
    days = (
        F.when(as_of < start, day_diff(start, as_of))
        .when(as_of <= end, F.greatest(day_diff(end, as_of), F.lit(0).cast("bigint")))
        .otherwise(F.lit(0).cast("bigint"))
    )
    return status, days


def advance_status(
    status: Column, start: Column, end: Column, as_of: Column, days_remaining: Column
) -> tuple[Column, Column]:
    """Move a stored status forward to ``as_of``, never backward.

    planned -> planned/active/finished by the date; active -> finished after
    the end; anything else stays. The countdown follows the new status. A row
    whose start or end did not parse (null) keeps status and countdown.
    """
    zero = F.lit(0).cast("bigint")
    new_status = (
        F.when(status == "planned",
               F.when(as_of < start, F.lit("planned"))
               .when(as_of <= end, F.lit("active"))
               .otherwise(F.lit("finished")))
        .when((status == "active") & (as_of > end), F.lit("finished"))
        .otherwise(status)
    )
    new_days = (
        F.when(new_status == "planned", F.greatest(day_diff(start, as_of), zero))
        .when(new_status == "active", F.greatest(day_diff(end, as_of), zero))
        .otherwise(zero)
    )
    dated = start.isNotNull() & end.isNotNull()
    return (
        F.when(dated, new_status).otherwise(status),
        F.when(dated, new_days).otherwise(days_remaining),
    )
