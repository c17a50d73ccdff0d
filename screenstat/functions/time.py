"""Calendar helpers.  Feed timestamps are UTC wall-clock values (timestamp_ntz),
so day and month boundaries do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenstat.functions.text import col_of


def decade_of(year: Column | str) -> Column:
    """floor(year / 10) * 10 as an int: 1999 gives 1990, -1994 gives -2000."""
    return (F.floor(col_of(year) / 10) * 10).cast("int")


def utc_day(ts: Column | str) -> Column:
    return F.to_date(col_of(ts))


def utc_month(ts: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(col_of(ts)), "month")
