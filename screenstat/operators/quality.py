"""Checks that guard publishing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Non-null key values occurring in more than one row, with their count.

    A grouped count: the shuffle carries one partial count per key and task,
    so even a hot key costs little.
    """
    kept = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    counts = kept.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1)
    value = F.col(keys[0]).cast("string") if len(keys) == 1 else F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
    return counts.select(F.lit(table_name).alias("table_name"), value.alias("key_value"), F.col("n").cast("bigint"))


def unique_key_violations(titles: DataFrame, lists: DataFrame) -> DataFrame:
    """Duplicate tconst in the titles table and duplicate (crawl_id, rank) in
    the cleaned lists; publishing must stop while this is not empty."""
    return key_violations(titles, "stage1_titles", ["tconst"]).unionByName(
        key_violations(lists, "stage2_top1000", ["crawl_id", "rank"])
    )
