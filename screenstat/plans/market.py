"""Market (catalogue) queries and the two market jobs.

Query functions take ``(spark, data_dir)`` and return a lazy DataFrame over
the tables in ``data_dir``.  Jobs (``build_titles``, ``run_market_analysis``)
also write their outputs under an output folder and return what they wrote.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.operators import catalogue as cat
from screenstat.operators import effects
from screenstat.operators import market as mk
from screenstat.operators import models
from screenstat.session import output_root
from screenstat.sources import sinks
from screenstat.sources.dumps import preview_rows
from screenstat.sources.tables import read_basics, read_ratings


def titles_from(spark: SparkSession, data_dir: str, how: str = "left", max_missing_fields: int = 0) -> DataFrame:
    """Cleaned catalogue lines left-joined with cleaned ratings (lazy)."""
    merged = cat.merge_titles(
        cat.clean_basics(read_basics(spark, data_dir)), cat.clean_ratings(read_ratings(spark, data_dir)), how
    )
    return cat.filter_sparse_titles(merged, max_missing_fields)


# -- queries -----------------------------------------------------------------

def clean_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.clean_basics(read_basics(spark, data_dir))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.clean_ratings(read_ratings(spark, data_dir))


def filter_sparse_titles(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    return cat.filter_sparse_titles(titles_from(spark, data_dir), k)


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    b = cat.clean_basics(read_basics(spark, data_dir))
    r = cat.clean_ratings(read_ratings(spark, data_dir))
    merged = cat.merge_titles(b, r, "left")
    return cat.merge_audit(b, r, merged, cat.filter_sparse_titles(merged, 0), "left", 0)


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.profile_raw_tables(read_basics(spark, data_dir), read_ratings(spark, data_dir))


def preview_raw_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first lines of each dump as text, one row per (dump, line, column)."""
    legs = []
    for name, raw in (("basics", read_basics(spark, data_dir)), ("ratings", read_ratings(spark, data_dir))):
        head = preview_rows(raw, n).withColumn("line", F.monotonically_increasing_id())
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in raw.columns]
        legs.append(head.select(F.lit(name).alias("dump"), "line", F.inline(F.array(*entries))))
    return legs[0].unionByName(legs[1])


def join_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.join_orphans(clean_basics(spark, data_dir), clean_ratings(spark, data_dir))


def genre_token_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.genre_token_variants(read_basics(spark, data_dir))


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.genre_summary(titles_from(spark, data_dir))


def stage1_genre_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.stage1_genre_top10(titles_from(spark, data_dir))


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.decade_summary(titles_from(spark, data_dir))


def runtime_bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.runtime_bin_summary(titles_from(spark, data_dir))


def votes_bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.votes_bin_summary(titles_from(spark, data_dir))


def decade_genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.decade_genre_summary(titles_from(spark, data_dir))


def decade_top_genre_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.decade_top_genre_by_count(titles_from(spark, data_dir))


def decade_top_genre_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.decade_top_genre_by_rating(titles_from(spark, data_dir))


def subset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.subset_comparison(titles_from(spark, data_dir))


def runtime_rating_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.runtime_rating_corr(titles_from(spark, data_dir))


def compare_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.compare_genres(titles_from(spark, data_dir))


def compare_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.compare_decades(titles_from(spark, data_dir))


def compare_runtime_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.compare_runtime_bins(titles_from(spark, data_dir))


def compare_votes_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.compare_votes_bins(titles_from(spark, data_dir))


def max_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.max_rank_shift(titles_from(spark, data_dir))


def robustness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.robustness_summary(titles_from(spark, data_dir))


def top_compared_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.top_compared_genres(titles_from(spark, data_dir))


def decade_genre_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.decade_genre_robustness(titles_from(spark, data_dir))


def rating_trend_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.rating_trend_by_genre(titles_from(spark, data_dir))


def approx_distinct_titles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.approx_distinct_titles_by_genre(titles_from(spark, data_dir))


def approx_genre_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.approx_genre_rating_quantiles(titles_from(spark, data_dir))


# -- jobs --------------------------------------------------------------------

def build_titles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    how: str = "left",
    max_missing_fields: int = 0,
    force: bool = False,
) -> str:
    """Clean and merge the dumps into the titles table under ``out_dir``.

    Profiles both raw dumps first (with three sample rows each), writes the
    titles as Parquet unless a copy exists and ``force`` is off, and writes a
    run summary.  Returns the titles path.
    """
    started = time.time()
    raw_b, raw_r = read_basics(spark, data_dir), read_ratings(spark, data_dir)
    profile = cat.profile_raw_tables(raw_b, raw_r)
    samples = {name: [r.asDict() for r in raw.limit(3).collect()] for name, raw in (("basics", raw_b), ("ratings", raw_r))}
    sinks.write_document(
        spark,
        {"profile": [r.asDict() for r in profile.collect()], "samples": samples},
        sinks.output_path(out_dir, "profile_raw_tables"),
        force=True,
    )
    b, r = cat.clean_basics(raw_b), cat.clean_ratings(raw_r)
    merged = cat.merge_titles(b, r, how)
    titles = cat.filter_sparse_titles(merged, max_missing_fields)
    path = sinks.write_if_absent(titles, sinks.output_path(out_dir, "titles"), force=force)
    audit = cat.merge_audit(b, r, merged, titles, how, max_missing_fields).first().asDict()
    audit["elapsed_seconds"] = round(time.time() - started, 3)
    sinks.write_document(spark, audit, sinks.output_path(out_dir, "merge_summary"), force=True)
    return path


def run_market_analysis(spark: SparkSession, data_dir: str, out_dir: str, force: bool = False) -> DataFrame:
    """Stage 1: titles, the seven market summaries and the robustness table.

    Each summary reads the stored titles table, not the dumps, so the join
    runs once.  Steps run in order and a failure stops the job, leaving
    earlier outputs in place.  Returns the robustness rows as written.
    """
    titles_path = build_titles(spark, data_dir, out_dir, force=force)
    titles = spark.read.parquet(titles_path)
    builders = {
        "genre_summary": mk.genre_summary,
        "decade_summary": mk.decade_summary,
        "runtime_bin_summary": mk.runtime_bin_summary,
        "votes_bin_summary": mk.votes_bin_summary,
        "decade_top_genre_by_count": mk.decade_top_genre_by_count,
        "decade_top_genre_by_rating": mk.decade_top_genre_by_rating,
        "subset_comparison": mk.subset_comparison,
        "robustness_summary": mk.robustness_summary,
    }
    counts, written = {}, {}
    for name, build in builders.items():
        written[name] = spark.read.parquet(sinks.write_parquet(build(titles), sinks.output_path(out_dir, "market", name), force=force))
        counts[name] = written[name].count()
    counts["titles"] = titles.count()
    sinks.write_document(spark, {"rows": counts}, sinks.output_path(out_dir, "market_summary"), force=True)
    return written["robustness_summary"]


def clean_merge_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The titles table as the Stage 1 job stores it (overwriting its last copy)."""
    return spark.read.parquet(build_titles(spark, data_dir, output_root(spark, data_dir), force=True))


def market_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_market_analysis(spark, data_dir, output_root(spark, data_dir), force=True)


def rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What genre, decade, runtime and votes each add to a title's rating."""
    return effects.rating_effects(titles_from(spark, data_dir))


def title_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Market segments: rated titles clustered by genre mix, runtime, decade
    and rating (k-means), described by size, means and distinctive genres."""
    assigned, _ = models.title_segments(titles_from(spark, data_dir), k=k)
    return models.describe_segments(assigned)
