"""Number rows in order without gathering them.

Spark's ``row_number`` needs all rows of a group in one task.  Here rows are
sorted by ranges, each range is numbered where it lies, and the number of rows
before each range, a table with a line for each range, is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenstat.session import checkpointed

_SLOT = 1 << 33  # monotonically_increasing_id leaves so many ids to a partition


def numbered(df: DataFrame, name: str, order: list, by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with a column ``name`` that numbers the rows of each ``by`` value
    from 1 in ``order`` (columns; nulls of ``by`` count as one value).

    A group may be larger than any task's memory: it is spread over as many
    ranges as its rows need.  Rows that tie get different numbers; add columns
    to ``order`` where these must not change from run to run.
    """
    keys = [*by, *order]
    placed = checkpointed(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()))
    return _with_offsets(placed, name, by, F.floor(F.col("_at") / _SLOT), ["_range"])


def numbered_as_stored(df: DataFrame, name: str, file: str = "_file", block: str = "_block") -> DataFrame:
    """``df`` with the place of each row in its file, from 1.

    ``df`` comes from ``with_file_place`` and was written since, so that its
    ids stay the same.
    """
    return _with_offsets(df, name, (file,), F.col(block), ["_range"]).drop(block)


def with_file_place(scan: DataFrame) -> DataFrame:
    """A file scan with each row's file, the block of it that the row was read
    from, and an id that grows along the block."""
    return scan.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at"))


def _with_offsets(placed: DataFrame, name: str, by: tuple[str, ...], part, order: list[str]) -> DataFrame:
    placed = placed.withColumn("_range", part)
    ranges = placed.groupBy(*by, "_range").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    earlier = F.sum("_rows").over(Window.partitionBy(*by).orderBy(*order)) - F.col("_rows")
    named = {c: f"_of_{i}" for i, c in enumerate((*by, "_range"))}
    offsets = ranges.select(*(F.col(c).alias(n) for c, n in named.items()), (earlier - F.col("_first") + 1).alias("_before"))
    joined = placed.join(offsets, [F.col(c).eqNullSafe(F.col(n)) for c, n in named.items()])
    return joined.withColumn(name, F.col("_before") + F.col("_at")).drop(*named.values(), "_before", "_range", "_at")
