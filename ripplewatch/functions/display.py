"""Rounding and display helpers for verdicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: str | Column, decimals: int) -> Column:
    """Round like NumPy: scale, round half to even with ``rint``, scale back.

    Spark's ``round`` rounds half up and ``bround`` works on the exact decimal
    value, so neither reproduces 0.575 -> 0.57 and 8.345 -> 8.35; ``rint`` on the
    scaled double does.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def fixed_decimals(col: str | Column, decimals: int) -> Column:
    """Text of a double with exactly ``decimals`` decimals; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", c))


def fixed_with_unit(col: str | Column, decimals: int, unit: str) -> Column:
    """Text of a double with ``decimals`` decimals and a unit; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f{unit}", c))


def top_class(probabilities: str | Column) -> tuple[Column, Column]:
    """Largest probability and its 0-based index; the first wins a tie."""
    p = F.col(probabilities) if isinstance(probabilities, str) else probabilities
    best = F.array_max(p)
    return best, (F.array_position(p, best) - F.lit(1)).cast("int")


def utc_day(col: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86_400)).cast("int"))


def utc_hour(col: str | Column) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / F.lit(3_600)) * F.lit(3_600))
