"""Start from the text files that the catalogue's sources deliver.

Dumps are tab-separated and never quoted, list files are comma-separated with
quotes where needed, pages are saved responses, one to a file.  Fields are
matched by the header line of the file they are in, so files with other
columns, or the same in another order, can lie side by side.  Each record keeps
its file and its place in it, which is the order "the first N lines" refers to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.functions.text import DUMP_NULL_TOKEN
from screenstat.operators.numbering import numbered_as_stored, with_file_place
from screenstat.session import checkpointed
from screenstat.sources.published import PublishedTables
from screenstat.sources.tables import BASICS_COLUMNS, LIST_COLUMNS, RATINGS_COLUMNS

TEXT_SOURCES = {"title_basics": BASICS_COLUMNS, "title_ratings": RATINGS_COLUMNS, "ranked_lists": LIST_COLUMNS, "api_pages": ("payload",)}
MOST_FIELDS = 100  # columns that a list file may have


class MissingFiles(FileNotFoundError):
    """Raised before anything is read when a source has no files."""


def check_files(spark: SparkSession, files: dict[str, str]) -> None:
    """Stop if a path (a file, a folder or a pattern) has no file, and name all of those."""
    jvm, missing = spark.sparkContext._jvm, []
    for name, path in files.items():
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(p) or []
        if not any(status.isFile() or fs.listFiles(status.getPath(), True).hasNext() for status in found):
            missing.append(f"{name} ({path})")
    if missing:
        raise MissingFiles("no files for " + ", ".join(missing))


def tab_fields(line: Column) -> Column:
    """Every tab separates, whatever quotes there are."""
    return F.split(line, "\t")


def comma_fields(line: Column) -> Column:
    """Fields of a comma-separated line, empty text where there is none;
    doubled quotes stand for one."""
    names = [f"c{i}" for i in range(MOST_FIELDS)]
    parsed = F.from_csv(line, ", ".join(f"{n} string" for n in names), {"quote": '"', "escape": '"', "maxCharsPerColumn": "-1"})
    return F.array(*[F.coalesce(parsed[n], F.lit("")) for n in names])


def read_records(spark: SparkSession, path: str, columns: tuple[str, ...], fields) -> DataFrame:
    """Records of text files with a header line, as text by column name, with
    ``file`` and ``place``, the record's number in it.

    A column that a file lacks is null there; other columns are left out.
    """
    lines = checkpointed(with_file_place(spark.read.text(path)))
    placed = numbered_as_stored(lines, "line")
    headers = placed.where("line = 1").select(F.col("_file").alias("of_file"), F.transform(fields(F.regexp_replace("value", "^\ufeff", "")), F.trim).alias("header"))
    records = placed.where("line > 1").select("_file", "line", fields(F.col("value")).alias("fields")).join(headers, F.col("_file") == F.col("of_file"))
    # Null for a name that the header lacks, and beyond the end of a short dump line.
    field = lambda c: F.get("fields", (F.array_position("header", F.lit(c)) - 1).cast("int"))
    return records.select(*(field(c).alias(c) for c in columns), F.col("_file").alias("file"), (F.col("line") - 1).alias("place"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved pages, one record to a file; a line end that closes the file isn't part of it."""
    return spark.read.text(path, wholetext=True).select(F.regexp_replace("value", "\\n\\z", "").alias("payload"), F.col("_metadata.file_path").alias("file"), F.lit(1).cast("bigint").alias("place"))


def run_import(spark: SparkSession, files: dict[str, str], root: str) -> PublishedTables:
    """Read every source's files (paths by the names in ``TEXT_SOURCES``) into
    tables of the same names, published together under ``root``."""
    check_files(spark, files)
    readers = {"title_basics": tab_fields, "title_ratings": tab_fields, "ranked_lists": comma_fields}
    tables = PublishedTables(spark, root)
    tables.publish({name: read_records(spark, path, TEXT_SOURCES[name], readers[name]) if name in readers else read_pages(spark, path) for name, path in files.items()})
    return tables


def profile_import(tables: PublishedTables) -> DataFrame:
    """Per source and column: records, filled values, different ones, and their
    characters.  The dumps' null token counts as not filled."""
    legs = []
    for name, columns in TEXT_SOURCES.items():
        empty = ["", DUMP_NULL_TOKEN] if name in ("title_basics", "title_ratings") else [""]
        cells = tables.read(name).select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(~F.col(c).isin(empty), F.col(c)).alias("value")) for c in columns])))
        # Each value once first, so a frequent one never gathers in a task.
        values = cells.groupBy("column_name", "value").agg(F.count("*").alias("n"))
        legs.append(values.groupBy("column_name").agg(
            F.sum("n").alias("records"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
            F.count("value").alias("distinct_values"), F.coalesce(F.sum(F.col("n") * F.length("value")), F.lit(0)).alias("characters"),
        ).select(F.lit(name).alias("source"), "column_name", "records", "filled", "distinct_values", "characters"))
    return reduce(DataFrame.unionAll, legs)


def first_records(tables: PublishedTables, name: str, n: int) -> DataFrame:
    """The first ``n`` records of a source in file order, the same at any partitioning."""
    return tables.read(name).orderBy("file", "place").limit(n)
