"""Text cleaning.

Source systems pad names with tabs, no-break spaces and ideographic spaces,
so a plain ``trim`` (ASCII space only) is not enough.  Edges are stripped of
every character that Python's ``str.strip()`` treats as whitespace: the
Unicode White_Space set plus the four ASCII separators U+001C..U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of text: the Unicode White_Space set
# (TAB, LF, VT, FF, CR, SPACE, NEL, NBSP, OGHAM SPACE MARK, EN QUAD .. HAIR SPACE,
# LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE,
# IDEOGRAPHIC SPACE) plus the separators U+001C..U+001F.  The \x{..} escapes are
# understood by both Java regular expressions and RE2.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# The same characters as a plain set, in code-point order, for ``trim``: it
# strips them without a regular expression, about twice as fast.
EDGE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text that a missing value turns into: movements and weights are upper-cased,
# so a null name reads 'NONE' there; counts and picks keep case ('None'); a
# blank weight-sheet key reads 'NAN', so it never matches a null fact.
NULL_UPPER = "NONE"
NULL_KEEP_CASE = "None"
NULL_WEIGHT_KEY = "NAN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove whitespace at both ends; null stays null."""
    return F.trim(_col(c).cast("string"), F.lit(EDGE_CHARS))


def clean_label(c: Column | str) -> Column:
    """Movement text: stripped, upper-cased, null as 'NONE'."""
    return F.upper(F.coalesce(strip_edges(c), F.lit(NULL_UPPER)))


def clean_name(c: Column | str) -> Column:
    """Count and pick text: stripped, case kept, null as 'None'."""
    return F.coalesce(strip_edges(c), F.lit(NULL_KEEP_CASE))


def clean_key(c: Column | str) -> Column:
    """Weight-sheet key: stripped, upper-cased, null as 'NAN'."""
    return F.upper(F.coalesce(strip_edges(c), F.lit(NULL_WEIGHT_KEY)))
