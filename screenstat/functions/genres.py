"""Genre fields hold up to a few comma-joined names; these helpers turn them into tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenstat.functions.text import col_of, strip_ws

UNKNOWN_GENRE = "Unknown"


# Fields are split on a single comma: Spark splits single-character patterns
# without a regular expression, while the per-token strip reuses one compiled
# pattern.  (A whitespace-tolerant split pattern would be recompiled per row.)


def genre_tokens(c: Column | str) -> Column:
    """Stripped, non-empty tokens, in order, repeats and ``Unknown`` kept.

    A null field gives an empty array.
    """
    parts = F.split(F.coalesce(col_of(c), F.lit("")), ",")
    return F.filter(F.transform(parts, strip_ws), lambda t: t != "")


def known_genre_tokens(c: Column | str) -> Column:
    """Tokens of the top-list analyses: a null field reads as ``Unknown``, then
    ``Unknown`` and empty tokens are dropped."""
    parts = F.split(F.coalesce(col_of(c), F.lit(UNKNOWN_GENRE)), ",")
    return F.filter(
        F.transform(parts, strip_ws), lambda t: (t != "") & (t != UNKNOWN_GENRE)
    )
