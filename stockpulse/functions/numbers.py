"""Lenient numbers, rounding and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stockpulse.functions.text import strip_edges

# A decimal number written with '.' as the point: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.  Anything else,
# such as '12,5', '12 un', 'N/A' or '1d', is not a number.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parsed_number(c: Column | str, source_type=None) -> Column:
    """A number as double; null for bad, null or NaN input.

    ``source_type`` is the column's Spark type when known; numeric input is
    only cleaned of NaN and null, text is trimmed and matched against
    ``DECIMAL_TEXT`` before the cast so that ANSI mode never raises.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(source_type, NumericType):
        value = col.cast("double")
    else:
        text = strip_edges(col)
        value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.nanvl(value, F.lit(None).cast("double"))


def lenient_number(c: Column | str, default: float, source_type=None) -> Column:
    """Parse a number, falling back to ``default`` for bad, null or NaN input."""
    return F.coalesce(parsed_number(c, source_type), F.lit(float(default)))


def round_half_even(c: Column | str, places: int = 0) -> Column:
    """Round by scaling, rounding half to even and scaling back: ``rint(v * 10^n) / 10^n``.

    Spark's ``round`` and ``bround`` round the decimal expansion instead, which
    differs on values such as 0.575 at two places.
    """
    col = F.col(c) if isinstance(c, str) else c
    if places == 0:
        return F.rint(col)
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous x 100; null when previous is 0 or null."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return F.when(prev != 0, (cur - prev) / prev * F.lit(100.0))
