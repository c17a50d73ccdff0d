"""The number rule used for every numeric column read from text.

A value counts only if, after stripping surrounding whitespace, it is a finite
decimal number: optional sign, digits with an optional point, optional
exponent.  So ``12.0``, ``1e2``, `` 90 `` and ``-90`` parse while ``1,090``,
``90m``, ``nan``, ``inf`` and ``7.3x`` do not.  Integer columns take whole
values only (``90.5`` is null).  Everything else becomes null; nothing raises,
whatever the ANSI setting of the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from screenstat.functions.text import col_of, strip_ws

# Signed decimal with optional fraction and exponent, ASCII digits only.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def stable(c: Column | str, places: int = 9) -> Column:
    """A mean rounded for ranking and threshold tests.

    Means summed in different orders can differ in their last bits; rounding
    far below the data's precision makes equal means tie and keeps strict
    threshold tests from flipping on noise.
    """
    return F.round(col_of(c), places)


def with_numbers(df: DataFrame, columns: dict[str, DataType]) -> DataFrame:
    """Replace the listed text columns by numbers under the number rule.

    The rule runs as three projections (strip, then match, then the typed
    value) so that each value's regular expressions run once: a column
    expression repeated inside ``CASE WHEN`` branches would otherwise be
    evaluated again in every branch.  Other columns pass through unchanged.
    """

    def stage(frame: DataFrame, fn) -> DataFrame:
        return frame.select(*[fn(c).alias(c) if c in columns else F.col(c) for c in frame.columns])

    stripped = stage(df, lambda c: strip_ws(F.col(c)))
    numeric = stage(stripped, lambda c: F.when(F.col(c).rlike(DECIMAL_PATTERN), F.col(c)))

    def typed(c: str) -> Column:
        double = F.col(c).try_cast("double")
        if isinstance(columns[c], DoubleType):
            return F.when(F.abs(double) < F.lit(float("inf")), double)
        # A decimal keeps every digit of a BIGINT; the double shows fractions too small for it.
        exact = F.col(c).try_cast("decimal(38,18)")
        return F.when((exact % 1 == 0) & (double % 1 == 0), exact.try_cast(columns[c]))

    return stage(numeric, typed)
