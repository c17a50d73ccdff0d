"""Cleaning and joining the catalogue and rating dumps (the titles table).

Every function takes and returns DataFrames; nothing is collected.  The raw
dumps are all text: ``\\N`` and empty text are null, numbers follow the number
rule of :mod:`screenstat.functions.numbers`, and other text is kept exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from screenstat.functions.numbers import with_numbers
from screenstat.functions.text import DUMP_NULL_TOKEN, dump_null, strip_ws
from screenstat.sources.tables import BASICS_COLUMNS, RATINGS_COLUMNS

TITLE_COLUMNS = BASICS_COLUMNS + ("averageRating", "numVotes")
_BASICS_INT_COLUMNS = ("isAdult", "startYear", "endYear", "runtimeMinutes")


def clean_basics(raw: DataFrame) -> DataFrame:
    """Nine columns, typed year/runtime/adult flag, lines without an id dropped.

    No deduplication and no filter on type or adult flag: repeated lines stay.
    """
    text = raw.select(*[dump_null(c).alias(c) for c in BASICS_COLUMNS]).where(F.col("tconst").isNotNull())
    return with_numbers(text, {c: IntegerType() for c in _BASICS_INT_COLUMNS})


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Typed rating (double) and vote count (bigint); lines without an id dropped."""
    text = raw.select(*[dump_null(c).alias(c) for c in RATINGS_COLUMNS]).where(F.col("tconst").isNotNull())
    return with_numbers(text, {"averageRating": DoubleType(), "numVotes": LongType()})


def merge_titles(basics: DataFrame, ratings: DataFrame, how: str = "left") -> DataFrame:
    """Join cleaned ratings onto cleaned catalogue lines by exact title id.

    Each pair of lines with equal ids gives a row, so repeated ids multiply;
    with ``how="left"`` a catalogue line without a rating keeps null rating
    columns and ratings without a catalogue line vanish.  Both sides are
    shuffled once on ``tconst``; adaptive execution splits a hot id.
    """
    if how not in ("left", "inner"):
        raise ValueError("join type must be 'left' or 'inner'")
    return basics.join(ratings, on="tconst", how=how).select(*TITLE_COLUMNS)


def missing_fields(columns=TITLE_COLUMNS):
    """Number of null fields of a row among ``columns``."""
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in columns])


def filter_sparse_titles(titles: DataFrame, max_missing_fields: int = 0) -> DataFrame:
    """Keep rows with at most ``max_missing_fields`` nulls among the eleven
    title columns.  0 disables the filter (the default merge keeps all rows)."""
    if max_missing_fields <= 0:
        return titles
    return titles.where(missing_fields() <= max_missing_fields)


def one_row(**scalars: DataFrame) -> DataFrame:
    """Combine one-row, one-column aggregates into a single row without a join.

    Each input is tagged and stacked, then folded by a global aggregate; every
    leg is an ordinary distributed aggregate, so nothing large meets the driver.
    """
    legs = [
        df.select(F.lit(name).alias("_k"), F.col(df.columns[0]).cast("double").alias("_v"))
        for name, df in scalars.items()
    ]
    stacked = reduce(DataFrame.unionByName, legs)
    return stacked.agg(*[F.max(F.when(F.col("_k") == n, F.col("_v"))).alias(n) for n in scalars])


def merge_audit(
    basics: DataFrame,
    ratings: DataFrame,
    titles_before_sparse: DataFrame,
    titles: DataFrame,
    join_type: str = "left",
    max_missing_fields: int = 0,
) -> DataFrame:
    """Row accounting of a merge: rows after cleaning each dump, rows dropped as
    sparse, rows in the merged titles, and the options used."""
    counts = one_row(
        b=basics.agg(F.count("*")),
        r=ratings.agg(F.count("*")),
        m=titles_before_sparse.agg(F.count("*")),
        t=titles.agg(F.count("*")),
    )
    return counts.select(
        F.col("b").cast("bigint").alias("rows_after_clean_basics"),
        F.col("r").cast("bigint").alias("rows_after_clean_ratings"),
        (F.col("m") - F.col("t")).cast("bigint").alias("rows_dropped_sparse"),
        F.col("t").cast("bigint").alias("rows_after_merge"),
        F.lit(join_type).alias("join_type"),
        F.lit(max_missing_fields).cast("int").alias("max_missing_fields"),
    )


def profile_dump(raw: DataFrame, dump: str) -> DataFrame:
    """Shape and share of missing values per column, before any coercion.

    A value is missing when it is null, the dump's ``\\N`` token or empty
    text.  missing_pct is rounded half-even to two decimals.  One aggregate
    pass computes every column; the result is unpivoted to one row per column.
    """
    cols = raw.columns
    aggs = [F.count("*").alias("_rows")] + [
        F.count_if(F.col(c).isNull() | (F.col(c) == DUMP_NULL_TOKEN) | (F.col(c) == "")).alias(f"_m{i}")
        for i, c in enumerate(cols)
    ]
    one = raw.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).alias("column_pos"),
            F.col(f"_m{i}").alias("missing"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.col("_rows"), F.inline(F.array(*entries))).select(
        F.lit(dump).alias("dump"),
        "column_name",
        F.col("_rows").cast("bigint").alias("rows"),
        F.lit(len(cols)).cast("int").alias("n_columns"),
        F.when(
            F.col("_rows") > 0,
            F.bround(F.col("missing") * F.lit(100.0) / F.col("_rows"), 2),
        ).alias("missing_pct"),
        "column_pos",
    )


def profile_raw_tables(raw_basics: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    return (
        profile_dump(raw_basics, "basics")
        .unionByName(profile_dump(raw_ratings, "ratings"))
        .orderBy("dump", "column_pos")
        .drop("column_pos")
    )


def join_orphans(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Title ids on exactly one side of the join, with their line counts.

    Both sides are first reduced to one row per id (partial aggregation keeps
    the shuffle small even for a heavily repeated id); the outer join then
    reuses that hash partitioning instead of shuffling again.
    """
    b = basics.groupBy("tconst").agg(F.count("*").alias("b_lines"))
    r = ratings.groupBy("tconst").agg(F.count("*").alias("r_lines"))
    j = b.join(r, "tconst", "full_outer")
    return j.where(F.col("b_lines").isNull() | F.col("r_lines").isNull()).select(
        "tconst",
        F.when(F.col("r_lines").isNull(), F.lit("basics_only")).otherwise(F.lit("ratings_only")).alias("side"),
        F.coalesce("b_lines", "r_lines").cast("bigint").alias("lines"),
    )


def genre_token_variants(raw_basics: DataFrame) -> DataFrame:
    """Genre spellings that differ only by case or surrounding whitespace.

    Each raw comma-separated piece is a token as written; its normal form is
    stripped and lower-cased.  A normal form with more than one distinct raw
    token is reported with its variants (code-point order) and the number of
    catalogue lines, repeats included, that contain any of them.
    """
    g = dump_null("genres")
    lines = raw_basics.select(F.monotonically_increasing_id().alias("_line"), g.alias("g")).where(
        F.col("g").isNotNull()
    )
    pieces = lines.select(
        "_line",
        F.explode(
            F.transform(F.split("g", ","), lambda t: F.struct(F.lower(strip_ws(t)).alias("n"), t.alias("raw")))
        ).alias("p"),
    ).select("_line", F.col("p.n").alias("normal_form"), F.col("p.raw").alias("raw"))
    pieces = pieces.where(F.col("normal_form") != "")
    per_form = pieces.groupBy("normal_form").agg(
        F.array_sort(F.collect_set("raw")).alias("variants"),
        F.count_distinct("_line").alias("lines"),
    )
    return per_form.where(F.size("variants") > 1).select(
        "normal_form", "variants", F.col("lines").cast("bigint").alias("lines")
    )
