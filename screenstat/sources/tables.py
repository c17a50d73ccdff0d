"""Readers for the raw inputs of the catalogue.

Every table is one Parquet dataset named after it inside a data folder.  The
catalogue and rating dumps, and the crawler's ranked lists, keep their text
form (all columns strings) exactly as the dumps give them; cleaning happens in
the operators, so a reader never drops or alters a line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BASICS_COLUMNS = (
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres",
)
RATINGS_COLUMNS = ("tconst", "averageRating", "numVotes")
LIST_COLUMNS = (
    "rank", "tconst", "title", "titleType", "year", "runtimeMinutes",
    "genres", "averageRating", "numVotes", "title_url",
)


def _strings(names) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


RAW_SCHEMAS: dict[str, StructType] = {
    "title_basics": _strings(BASICS_COLUMNS),
    "title_ratings": _strings(RATINGS_COLUMNS),
    "ranked_lists": StructType(
        [StructField("crawl_id", LongType())] + list(_strings(LIST_COLUMNS).fields)
    ),
    "rating_feed": StructType([
        StructField("tconst", StringType()),
        StructField("averageRating", DoubleType()),
        StructField("numVotes", LongType()),
        StructField("observed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
    ]),
    "crawl_requests": StructType([
        StructField("crawl_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("min_rating", DoubleType()),
        StructField("max_rating", DoubleType()),
        StructField("locale", StringType()),
        StructField("sort_by", StringType()),
        StructField("sort_order", StringType()),
        StructField("title_limit", IntegerType()),
        StructField("page_size", IntegerType()),
        StructField("output", StringType()),
    ]),
    "api_pages": StructType([
        StructField("crawl_id", LongType()),
        StructField("page_no", IntegerType()),
        StructField("request_after", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    The schema is declared rather than inferred so that a reader never depends
    on the files' footers agreeing; the Parquet scan still prunes columns and
    pushes filters because it is an ordinary DataFrame source.
    """
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_basics")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_ratings")


def read_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ranked_lists")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_feed")


def read_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_requests")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")
