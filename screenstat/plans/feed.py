"""Queries over the rating feed, and the job that merges it into current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenstat.operators import catalogue as cat
from screenstat.operators import feed as fd
from screenstat.session import output_root
from screenstat.sources import sinks
from screenstat.sources.published import PublishedTables
from screenstat.sources.snapshots import SnapshotTable
from screenstat.sources.tables import read_feed, read_ratings


def base_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.rating_base(cat.clean_ratings(read_ratings(spark, data_dir)))


def dedup_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.dedup_rating_feed(read_feed(spark, data_dir))


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.late_feed_rows(read_feed(spark, data_dir))


def vote_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch form of the streaming vote velocity over the whole feed."""
    return fd.vote_velocity(read_feed(spark, data_dir))


def top_vote_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.top_vote_gainers(read_feed(spark, data_dir))


def ratings_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.ratings_feed_drift(base_from(spark, data_dir), read_feed(spark, data_dir))


def approx_top_feed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.approx_top_feed_titles(read_feed(spark, data_dir))


def approx_daily_active_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.daily_active_titles(read_feed(spark, data_dir))


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings computed in one pass (no stored table)."""
    return fd.upsert_ratings(base_from(spark, data_dir), read_feed(spark, data_dir))


# -- jobs --------------------------------------------------------------------

def merge_feed_into_ratings(spark: SparkSession, table_path: str, base: DataFrame, feed: DataFrame) -> int:
    """Merge ``feed`` into the published current-ratings table at ``table_path``.

    The first run seeds the table from ``base``.  Each run writes a new
    committed version of the table from the current version and the feed; a
    failed run leaves the current version untouched, and rerunning with rows
    already merged changes nothing.  Returns the new version number.
    """
    table = SnapshotTable(spark, table_path)
    current = table.read()
    state = current if current is not None else fd.initial_state(base)
    return table.write(fd.merge_current_ratings(state, feed))


def upsert_ratings_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole feed into a fresh current-ratings table and return it."""
    out = output_root(spark, data_dir)
    path = sinks.output_path(out, "current_ratings")
    table = SnapshotTable(spark, path)
    start = table.current_version()
    state = fd.initial_state(base_from(spark, data_dir))
    if start is not None:
        # A fresh table per run of this query: seed a new version from the base.
        table.write(state)
    version = merge_feed_into_ratings(spark, path, base_from(spark, data_dir), read_feed(spark, data_dir))
    return table.read(version).select("tconst", "averageRating", "numVotes", "updated_at")


def add_to_history(spark: SparkSession, root: str, feed: DataFrame) -> PublishedTables:
    """Apply feed rows to the rating history published under ``root``.

    A late row can split a period or join two, so the observations behind the
    periods are kept with them.  Only titles with new rows are worked out
    again.  The outcome doesn't depend on how the feed is cut or ordered, and
    rows that come again change nothing.
    """
    tables = PublishedTables(spark, root)
    new = fd.usable(feed).select(*fd.FEED_COLUMNS)
    if "rating_history" not in tables.folders():
        tables.publish({"observations": new, "rating_history": fd.rating_periods(new)})
        return tables
    touched = new.select("tconst").distinct()
    periods = fd.rating_periods(tables.read("observations").join(touched, "tconst", "left_semi").unionByName(new))
    history = tables.read("rating_history").join(touched, "tconst", "left_anti").unionByName(periods)
    tables.publish({"observations": new, "rating_history": history}, {"observations": "append", "rating_history": "replace"})
    return tables


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title's periods of equal rating over the whole feed."""
    root = sinks.output_path(output_root(spark, data_dir), "history")
    return add_to_history(spark, root, read_feed(spark, data_dir)).read("rating_history")
