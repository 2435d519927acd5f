"""Small column expressions used across the jobs.

Calendar arithmetic is done on epoch microseconds, so dates, months and
buckets are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_micros(ts: Column, step_micros: int) -> Column:
    """Epoch microseconds of ``ts`` rounded down to a multiple of ``step_micros``."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(step_micros))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date((floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the aligned UTC bucket of ``seconds`` that holds ``ts``."""
    return F.timestamp_micros(floor_micros(ts, seconds * MICROS_PER_SECOND))


def month_key(day: Column) -> Column:
    """``yyyymm`` of a date as an integer, the partition month."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def minutes_crossed(start: Column, end: Column) -> Column:
    """Whole minutes between two times truncated to the minute (20:51:59 to 20:52:01 is 1)."""
    return ((floor_micros(end, MICROS_PER_MINUTE) - floor_micros(start, MICROS_PER_MINUTE))
            / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), F.when(denominator != 0, denominator.cast("double")))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; 0 when the denominator is 0."""
    return F.coalesce(ratio_or_null(numerator, denominator), F.lit(0.0))


def percent_half_even(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, two places, halves to even; 0 on a zero denominator."""
    return F.bround(ratio_or_zero(numerator * F.lit(100.0), denominator), 2)


def _readable(value: Column, base: int, units: tuple[str, str, str, str]) -> Column:
    """Shared ladder of :func:`readable_quantity` and :func:`readable_size`."""
    v = value.cast("double")
    out = F.format_string("%.2f%s", v, F.lit(units[0]))
    for power in (1, 2, 3):
        step = float(base ** power)
        out = F.when(v >= step, F.format_string("%.2f%s", v / F.lit(step), F.lit(units[power]))).otherwise(out)
    return out


def readable_quantity(n: Column) -> Column:
    """Counts as text: ``123.00``, ``4.57 thousand``, ``1.20 million``, ``3.00 billion``."""
    return _readable(n, 1000, ("", " thousand", " million", " billion"))


def readable_size(n: Column) -> Column:
    """Bytes as text in 1024 steps: ``512.00 B``, ``1.50 KiB``, ``2.00 MiB``, ``1.00 GiB``."""
    return _readable(n, 1024, (" B", " KiB", " MiB", " GiB"))


def nulls_last(*cols: str | Column, descending: bool = False) -> list[Column]:
    """Sort keys that put NULL last, ascending or descending."""
    keys = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        keys.append(col.desc_nulls_last() if descending else col.asc_nulls_last())
    return keys
