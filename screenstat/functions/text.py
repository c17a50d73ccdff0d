"""Text helpers shared by the cleaning and analysis operators.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dumps write a missing value as the two characters backslash and N.
DUMP_NULL_TOKEN = "\\N"

# Surrounding whitespace in the Unicode sense (the White_Space property), so
# tabs, no-break spaces and ideographic spaces are removed as well as blanks.
_LEADING_OR_TRAILING_WS = r"(?U)^\s+|\s+$"

# A title id: "tt" followed by one or more ASCII digits, nothing else.
TITLE_ID_PATTERN = r"^tt[0-9]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; null stays null."""
    return F.regexp_replace(col_of(c), _LEADING_OR_TRAILING_WS, "")


def dump_null(c: Column | str) -> Column:
    """Null for the dump's null token and for empty text, the value otherwise."""
    c = col_of(c)
    return F.when((c == DUMP_NULL_TOKEN) | (c == ""), F.lit(None)).otherwise(c)


def is_title_id(c: Column | str) -> Column:
    """True when the whole text is a title id (case-sensitive, ASCII digits)."""
    return col_of(c).rlike(TITLE_ID_PATTERN)


def title_url(tconst: Column | str, base: str = "https://titles.example.org/title/") -> Column:
    """Public page of a title: the base address, the id and a trailing slash."""
    return F.concat(F.lit(base), col_of(tconst), F.lit("/"))
