"""Generic row operators shared by the jobs: required values, valid ids,
the high-confidence filter, ordered heads and null-last sorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenstat.functions.text import is_title_id, strip_ws


def require_values(df: DataFrame, subset) -> DataFrame:
    """Drop rows with a null in any of ``subset``."""
    return df.dropna(how="any", subset=list(subset))


def filter_valid_ids(df: DataFrame, column: str = "tconst") -> DataFrame:
    """Strip the id and keep rows whose id is ``tt`` plus ASCII digits."""
    stripped = df.withColumn(column, strip_ws(column))
    return stripped.where(F.col(column).isNotNull() & is_title_id(column))


def high_confidence(df: DataFrame, threshold: int = 1000, votes: str = "numVotes") -> DataFrame:
    """Rows with at least ``threshold`` votes, a null count reading as 0."""
    return df.where(F.coalesce(F.col(votes), F.lit(0)) >= threshold)


def sort_rows(df: DataFrame, keys, descending=()) -> DataFrame:
    """Multi-key sort with nulls last in both directions; ``descending`` names
    the keys sorted high to low."""
    order: list[Column] = [
        F.col(k).desc_nulls_last() if k in descending else F.col(k).asc_nulls_last() for k in keys
    ]
    return df.orderBy(*order)


def head_rows(df: DataFrame, n: int, keys, descending=()) -> DataFrame:
    """The first ``n`` rows in the given order (a distributed top-k); 0 keeps all."""
    ordered = sort_rows(df, keys, descending)
    return ordered if n <= 0 else ordered.limit(n)
