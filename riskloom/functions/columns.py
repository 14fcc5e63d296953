"""Column expressions shared by the jobs: month keys, elapsed time, padding, casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Average Gregorian month in seconds (365.2425 days / 12), the unit of months since issue.
AVERAGE_MONTH_SECONDS = 2629746
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(ts: str | Column) -> Column:
    """yyyyMM as an integer: year * 100 + month."""
    t = col(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def elapsed_average_months(start: str | Column, end: str | Column) -> Column:
    """Average months from ``start`` to ``end``, rounded up: ceil(seconds / 2629746)."""
    return F.ceil(micros_between(start, end) / float(AVERAGE_MONTH_SECONDS * MICROS_PER_SECOND))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / float(MICROS_PER_DAY))


def zero_pad(c: str | Column, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer values are kept whole, never cut."""
    c = col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def digits_value(c: str | Column) -> Column:
    """Integer value of text made only of the digits 0-9, else null (leading zeros ignored)."""
    c = col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def integer_text(c: str | Column, dtype: str = "bigint") -> Column:
    """Integer value of text such as ``' 3'``, ``'+4'`` or ``'-2'``; null for anything else."""
    c = col(c)
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), stripped.try_cast(dtype))


def flag(cond: Column) -> Column:
    """0/1 integer of a condition; a null condition counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")
