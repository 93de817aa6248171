"""Display text for report cards, rankings and the race chart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANGE_SUFFIX = "% vs período anterior"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_duration(minutes: Column | str) -> Column:
    """Minutes as hh:mm:ss from whole seconds rounded half to even.

    Hours do not wrap at 24 and use floor division, so -0.5 minutes reads
    '-1:59:30'; null or NaN reads '-'.
    """
    m = _col(minutes)
    secs = F.rint(m * F.lit(60.0)).cast("long")
    hours = F.floor(secs / F.lit(3600))
    mins = F.floor(F.pmod(secs, F.lit(3600)) / F.lit(60))
    rest = F.pmod(secs, F.lit(60))
    text = F.format_string("%02d:%02d:%02d", hours, mins, rest)
    return F.when(m.isNull() | F.isnan(m), F.lit("-")).otherwise(text)


def format_thousands(n: Column | str) -> Column:
    """A whole number with '.' between groups of three digits (19958 -> '19.958'); null -> '-'."""
    return F.coalesce(F.translate(F.format_number(_col(n), 0), ",", "."), F.lit("-"))


def format_change(pct: Column | str) -> Column:
    """A signed percent with one decimal, '+' for zero and up; null -> ''."""
    p = _col(pct)
    sign = F.when(p >= 0, F.lit("+")).otherwise(F.lit(""))
    digits = F.translate(F.format_number(p, 1), ",", "")
    return F.when(p.isNull() | F.isnan(p), F.lit("")).otherwise(
        F.concat(sign, digits, F.lit(CHANGE_SUFFIX))
    )


def format_day(day: Column | str, with_time: bool = False) -> Column:
    """Day-first text: dd/MM/yyyy, optionally followed by HH:mm:ss."""
    return F.date_format(_col(day), "dd/MM/yyyy HH:mm:ss" if with_time else "dd/MM/yyyy")


def leaderboard_label(worker: Column | str, points: Column | str, rows: Column | str) -> Column:
    """'NAME - Pontos: 1,234 - Mov.: 56' with ',' between thousands."""
    return F.concat(
        _col(worker),
        F.lit(" - Pontos: "),
        F.format_number(_col(points), 0),
        F.lit(" - Mov.: "),
        F.format_number(_col(rows), 0),
    )
