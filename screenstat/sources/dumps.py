"""Readers for dumps in their original text formats.

The public catalogue ships as gzip tab-separated text with a header, ``\\N``
for a missing value and no quoting; the crawler writes CSV with a header.
Both are read as strings by header name (never by position), so a dump with
extra or reordered columns still binds correctly, and an absent column is
added as null.  Gzip is not splittable: convert a dump to Parquet once
(:func:`dump_to_parquet`) and let every later job read the Parquet copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.functions.text import DUMP_NULL_TOKEN


def conform_columns(df: DataFrame, columns, types: dict[str, str] | None = None) -> DataFrame:
    """Project to ``columns`` in order, adding absent ones as typed nulls."""
    types = types or {}
    present = set(df.columns)
    return df.select(*[
        F.col(c) if c in present else F.lit(None).cast(types.get(c, "string")).alias(c)
        for c in columns
    ])


def read_tsv_dump(spark: SparkSession, path: str, columns=None, keep_null_token: bool = True) -> DataFrame:
    """Read a tab-separated dump as text.

    Quoting is off (``quote=""``): a stray double quote in a title must not
    swallow the following fields and lines.  With ``keep_null_token`` the
    ``\\N`` token is kept as written, which is the form the cleaning operators
    expect; otherwise it reads as null.
    """
    reader = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escape", "")
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
    )
    if not keep_null_token:
        reader = reader.option("nullValue", DUMP_NULL_TOKEN)
    df = reader.csv(path)
    return conform_columns(df, columns) if columns else df


def read_csv_list(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read a crawler CSV as text: doubled quotes escape a quote, and an empty
    field stays an empty string (the crawler's way of writing a missing value)."""
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        # No field value means null: empty fields, quoted or not, stay "".
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    return conform_columns(df, columns) if columns else df


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` lines as untyped text, null tokens left as written."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]).limit(n)


def dump_to_parquet(df: DataFrame, path: str, mode: str = "ignore") -> None:
    """Store a dump once in a splittable columnar form."""
    df.write.mode(mode).parquet(path)


def read_saved_pages(spark: SparkSession, folder: str, crawl_id: int | None = None) -> DataFrame:
    """Saved JSON responses, one file per page, as rows of ``api_pages``.

    Each file is read whole; the page number is the last run of digits in
    the file name (``page_0003.json`` is page 3) and the fetch time is the
    file's modification time.  Files are read in parallel, one row each.
    """
    df = spark.read.text(folder, wholetext=True)
    name = F.col("_metadata.file_name")
    return df.select(
        F.lit(crawl_id).cast("bigint").alias("crawl_id"),
        F.regexp_extract(name, r"([0-9]+)[^0-9]*$", 1).cast("int").alias("page_no"),
        F.lit(None).cast("string").alias("request_after"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("payload"),
    )
