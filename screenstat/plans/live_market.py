"""Market summaries that follow the rating feed.

The job keeps current ratings, the titles table, market sums and the four
market summaries, published together.  A run merges new feed rows into the
ratings and brings the sums up to date from the changed titles alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.operators import catalogue as cat
from screenstat.operators import feed as fd
from screenstat.operators import monthly as mo
from screenstat.operators import sums as ms
from screenstat.plans.feed import base_from
from screenstat.session import checkpointed, output_root
from screenstat.sources import sinks
from screenstat.sources.published import PublishedTables
from screenstat.sources.tables import read_basics, read_feed, read_ratings


def start_market(spark: SparkSession, root: str, basics: DataFrame, base: DataFrame) -> int:
    """Publish the market as the rating dump shows it; returns the commit's number."""
    return _publish(spark, root, basics, fd.initial_state(base), ms.market_sums(basics, base))


def refresh_market(spark: SparkSession, root: str, basics: DataFrame, feed: DataFrame) -> int:
    """Publish the market after more feed rows; returns the commit's number.

    The catalogue must be the one that the market was started with.  Rows that
    were merged before change nothing, whatever their order, so a run can be
    repeated.  The commit before stays readable, and current until this one is
    complete.
    """
    tables = PublishedTables(spark, root)
    before = tables.read("current_ratings")
    touched = before.join(fd.usable(feed).select("tconst").distinct(), "tconst", "left_semi")
    merged = checkpointed(fd.merge_current_ratings(touched, feed))
    old = touched.select("tconst", F.col("averageRating").alias("old_rating"), F.col("numVotes").alias("old_votes"), F.lit(True).alias("known"))
    same = F.col("known") & F.col("averageRating").eqNullSafe(F.col("old_rating")) & F.col("numVotes").eqNullSafe(F.col("old_votes"))
    changed = checkpointed(merged.join(old, "tconst", "left").where(~F.coalesce(same, F.lit(False))))
    earlier = changed.where("known").select("tconst", F.col("old_rating").alias("averageRating"), F.col("old_votes").alias("numVotes"))
    sums = ms.updated_sums(tables.read("market_sums"), basics, earlier, changed.select("tconst", "averageRating", "numVotes"))
    ratings = before.join(merged.select("tconst"), "tconst", "left_anti").unionByName(merged)
    return _publish(spark, root, basics, ratings, sums)


def _publish(spark: SparkSession, root: str, basics: DataFrame, ratings: DataFrame, sums: DataFrame) -> int:
    tables, sums = PublishedTables(spark, root), checkpointed(sums)
    titles = cat.merge_titles(basics, ratings.select("tconst", "averageRating", "numVotes"))
    tables.publish({"current_ratings": ratings, "titles": titles, "market_sums": sums, **ms.summaries(sums)})
    return tables.commits.current_version()


def market_changes(spark: SparkSession, root: str, before: int, after: int) -> DataFrame:
    """Per genre, count and means of two commits side by side."""
    tables = PublishedTables(spark, root)
    sides = [
        tables.read("genre_summary", version).select("genre", *(F.col(c).alias(f"{name}_{side}") for c, name in (("title_count", "count"), ("mean_rating", "mean_rating"), ("mean_votes", "mean_votes"))))
        for version, side in ((before, "before"), (after, "after"))
    ]
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("count_before", "count_after")]
    return sides[0].join(sides[1], "genre", "full_outer").select("genre", *counts, "mean_rating_before", "mean_rating_after", "mean_votes_before", "mean_votes_after")


def refresh_market_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the market up to date with the whole feed; what changed per genre."""
    root = sinks.output_path(output_root(spark, data_dir), "live_market")
    basics = checkpointed(cat.clean_basics(read_basics(spark, data_dir)))
    before = start_market(spark, root, basics, base_from(spark, data_dir))
    return market_changes(spark, root, before, refresh_market(spark, root, basics, read_feed(spark, data_dir)))


def market_vote_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market's stability checks at every vote threshold, from one pass over the dumps."""
    sums = ms.market_sums(cat.clean_basics(read_basics(spark, data_dir)), cat.clean_ratings(read_ratings(spark, data_dir)))
    return ms.threshold_sweep(checkpointed(ms.profile(sums)))


def publish_months(spark: SparkSession, root: str, basics: DataFrame, base: DataFrame, feed: DataFrame) -> PublishedTables:
    """Publish the four market summaries of every month of the feed together.

    A late row can change months that were published before, so each run
    replaces them all in one commit; earlier commits stay readable.
    """
    tables, months = PublishedTables(spark, root), mo.feed_months(feed)
    values = mo.monthly_values(base, feed, months[0] if months else None)
    sums = checkpointed(mo.monthly_sums(basics, values if months else values.limit(0), months or [None]))
    tables.publish({f"monthly_{name}": summary for name, summary in mo.monthly_summaries(sums).items()})
    return tables


def market_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre summary as it stood at the end of each month of the feed."""
    root = sinks.output_path(output_root(spark, data_dir), "market_by_month")
    tables = publish_months(spark, root, cat.clean_basics(read_basics(spark, data_dir)), base_from(spark, data_dir), read_feed(spark, data_dir))
    tables.register("market_by_month")
    return tables.read("monthly_genre_summary")
