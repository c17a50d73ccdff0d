"""The rating feed: a stream of (title, rating, votes) observations.

Feed timestamps are UTC wall-clock values, so day boundaries and delays are
computed without the session time zone.  One title may carry a tenth of all
rows; every per-title reduction below is an aggregate that combines map-side
(``max``/``min`` over a struct), so that title is never gathered into one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenstat.functions.time import utc_day, utc_month

FEED_COLUMNS = ("tconst", "averageRating", "numVotes", "observed_at", "received_at")
LATENESS_DAYS = 2
STATE_COLUMNS = ("tconst", "averageRating", "numVotes", "updated_at", "received_at")


def usable(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())


def dedup_rating_feed(feed: DataFrame) -> DataFrame:
    """One row per distinct observation (nulls equal), with its first arrival."""
    return feed.groupBy("tconst", "observed_at", "averageRating", "numVotes").agg(
        F.min("received_at").alias("received_at")
    ).select(*FEED_COLUMNS)


def latest_per_title(feed: DataFrame) -> DataFrame:
    """Each title's latest usable observation: greatest observed_at, then
    received_at, then most votes, then highest rating."""
    best = usable(feed).groupBy("tconst").agg(
        F.max(F.struct("observed_at", "received_at", "numVotes", "averageRating")).alias("_l")
    )
    return best.select(
        "tconst",
        F.col("_l.averageRating").alias("averageRating"),
        F.col("_l.numVotes").alias("numVotes"),
        F.col("_l.observed_at").alias("observed_at"),
        F.col("_l.received_at").alias("received_at"),
    )


def rating_base(ratings: DataFrame) -> DataFrame:
    """The cleaned rating dump with one line per id: most votes (nulls last),
    then highest rating (nulls last)."""
    order = F.struct(
        F.col("numVotes").isNull().alias("a"), (-F.col("numVotes")).alias("b"),
        F.col("averageRating").isNull().alias("c"), (-F.col("averageRating")).alias("d"),
        F.col("averageRating").alias("rating"), F.col("numVotes").alias("votes"),
    )
    best = ratings.groupBy("tconst").agg(F.min(order).alias("_b"))
    return best.select("tconst", F.col("_b.rating").alias("averageRating"), F.col("_b.votes").alias("numVotes"))


def upsert_ratings(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Current ratings: a title with usable feed rows takes its latest one
    (``updated_at`` = its observed_at); other titles keep the base values.

    Idempotent and order-free: applying the same feed again, or in any order,
    gives the same table, because the latest observation is a ``max``.
    """
    latest = latest_per_title(feed).select(
        "tconst", F.col("averageRating").alias("_r"), F.col("numVotes").alias("_v"), F.col("observed_at").alias("_o")
    )
    j = base.join(latest, "tconst", "full_outer")
    has = F.col("_o").isNotNull()
    return j.select(
        "tconst",
        F.when(has, F.col("_r")).otherwise(F.col("averageRating")).alias("averageRating"),
        F.when(has, F.col("_v")).otherwise(F.col("numVotes")).alias("numVotes"),
        F.col("_o").alias("updated_at"),
    )


def merge_current_ratings(state: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge feed rows into a stored current-ratings state.

    The state has the columns of :func:`upsert_ratings` plus the winning
    row's ``received_at``; a stored row keeps its values unless a feed row is
    newer by (observed_at, received_at, votes, rating).  Because the winner is
    a ``max``, merging the same rows again changes nothing, so a rerun after
    a failure cannot double-apply.
    """
    incoming = latest_per_title(feed).withColumnRenamed("observed_at", "updated_at")
    both = state.select(*STATE_COLUMNS).unionByName(incoming.select(*STATE_COLUMNS))
    best = both.groupBy("tconst").agg(
        F.max(F.struct(
            F.col("updated_at").isNotNull().alias("_has"), "updated_at", "received_at", "numVotes", "averageRating"
        )).alias("_l")
    )
    return best.select(
        "tconst", F.col("_l.averageRating").alias("averageRating"), F.col("_l.numVotes").alias("numVotes"),
        F.col("_l.updated_at").alias("updated_at"), F.col("_l.received_at").alias("received_at"),
    )


def initial_state(base: DataFrame) -> DataFrame:
    """The state before any feed row: the base values, never updated."""
    return base.select(
        "tconst", "averageRating", "numVotes",
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end`` (UTC wall-clock values)."""
    return F.expr(f"timestampdiff(MICROSECOND, {_sql(start)}, {_sql(end)})")


def _sql(c: Column | str) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass column names")


def allowance_end(observed: str = "observed_at", days: int = LATENESS_DAYS) -> Column:
    """The end of an observation's UTC day plus the lateness allowance."""
    return F.date_add(utc_day(observed), 1 + days).cast("timestamp_ntz")


def is_late(observed: str = "observed_at", received: str = "received_at", days: int = LATENESS_DAYS) -> Column:
    return F.col(received) > allowance_end(observed, days)


def late_feed_rows(feed: DataFrame, days: int = LATENESS_DAYS) -> DataFrame:
    """Feed rows that arrived after their day's allowance, with the delay in
    whole seconds (rounded down)."""
    late = feed.where(is_late(days=days))
    return late.select(
        *FEED_COLUMNS,
        F.floor(micros_between("observed_at", "received_at") / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def on_time_votes(feed: DataFrame, days: int = LATENESS_DAYS) -> DataFrame:
    """The rows that count for the daily vote gain: on time and with votes."""
    rows = feed.where(~is_late(days=days) & F.col("numVotes").isNotNull())
    return rows.select("tconst", "observed_at", "numVotes", utc_day("observed_at").alias("day"))


def daily_velocity(votes: DataFrame) -> DataFrame:
    """Vote gain per title and day over rows of ``on_time_votes``.

    Rows are first reduced per distinct observed_at, so a repeated or
    conflicting observation counts once while its vote counts still bound the
    day's range.
    """
    per_obs = votes.groupBy("tconst", "day", "observed_at").agg(
        F.min("numVotes").alias("lo"), F.max("numVotes").alias("hi")
    )
    per_day = per_obs.groupBy("tconst", "day").agg(
        F.count("*").alias("observations"), F.min("lo").alias("min_votes"), F.max("hi").alias("max_votes")
    )
    return per_day.select(
        "tconst", "day", F.col("observations").cast("bigint").alias("observations"),
        "min_votes", "max_votes", (F.col("max_votes") - F.col("min_votes")).alias("votes_gained"),
    )


def vote_velocity(feed: DataFrame, days: int = LATENESS_DAYS) -> DataFrame:
    """Daily vote gain per title over the whole feed."""
    return daily_velocity(on_time_votes(feed, days))


def top_vote_gainers(feed: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC month, the ``k`` titles with the largest vote gain.

    The per-month ranking is a rank-limited window, which Spark plans as a
    partial top-k before the shuffle, so a month never gathers all its titles.
    """
    rows = feed.where(F.col("numVotes").isNotNull()).withColumn("month", utc_month("observed_at"))
    gains = rows.groupBy("month", "tconst").agg(
        (F.max("numVotes") - F.min("numVotes")).alias("votes_gained")
    )
    w = Window.partitionBy("month").orderBy(F.col("votes_gained").desc(), "tconst")
    ranked = gains.withColumn("rank_in_month", F.row_number().over(w)).where(F.col("rank_in_month") <= k)
    return ranked.select("month", "tconst", "votes_gained", F.col("rank_in_month").cast("int")).orderBy(
        "month", "rank_in_month"
    )


def ratings_feed_drift(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Titles whose latest feed values moved half a point or more from the dump
    (compared in whole tenths), or whose votes went down."""
    latest = latest_per_title(feed).select(
        "tconst", F.col("averageRating").alias("feed_rating"), F.col("numVotes").alias("feed_votes")
    )
    b = base.where(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull()).select(
        "tconst", F.col("averageRating").alias("dump_rating"), F.col("numVotes").alias("dump_votes")
    )
    j = b.join(latest, "tconst")
    tenths = (F.round(F.col("feed_rating") * 10) - F.round(F.col("dump_rating") * 10)).cast("bigint")
    votes_change = F.col("feed_votes") - F.col("dump_votes")
    out = j.select(
        "tconst", "dump_rating", "feed_rating", "dump_votes", "feed_votes",
        (tenths / F.lit(10.0)).alias("rating_change"), votes_change.alias("votes_change"), tenths.alias("_t"),
    )
    return out.where((F.abs("_t") >= 5) | (F.col("votes_change") < 0)).drop("_t")


def approx_top_feed_titles(feed: DataFrame, k: int = 100, counters: int = 10_000) -> DataFrame:
    """Heavy hitters of the feed: the ``k`` titles with most rows, estimated.

    Spark's frequent-items sketch tracks ``counters`` titles in each task, so
    memory and shuffle stay the same whatever the number of titles.  Estimates
    are off by at most 3.5/``counters`` of all rows, and exact while fewer
    titles than that occur.
    """
    top = feed.agg(F.expr(f"approx_top_k(tconst, {int(k)}, {int(counters)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("tconst"), F.col("count").cast("bigint").alias("rows_est")).orderBy(F.desc("rows_est"), "tconst")


def daily_active_titles(feed: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct titles observed per UTC day.

    ``exact`` is a two-phase distinct aggregate that shuffles only distinct
    (day, title) pairs; ``hll`` uses HyperLogLog++ sketches of fixed size per
    day for when even those pairs are too many (its small counts are not
    guaranteed exact).
    """
    rows = feed.select(utc_day("observed_at").alias("day"), "tconst")
    if method == "hll":
        agg = F.approx_count_distinct("tconst", rsd)
    else:
        agg = F.count_distinct("tconst")
    return rows.groupBy("day").agg(agg.cast("bigint").alias("titles_est")).orderBy("day")



def rating_periods(feed: DataFrame) -> DataFrame:
    """Each title's periods of equal rating, with votes at start and end.

    Of rows with the same title and observed_at the last received counts, then
    the one with most votes, then the highest rating.  A title may have a large
    part of all rows, so runs of equal ratings are first joined within each
    hour; only what is left of them meets in one task per title.
    """
    one = usable(feed).groupBy("tconst", "observed_at").agg(F.max(F.struct("received_at", "numVotes", "averageRating")).alias("_w"))
    rows = one.select(
        "tconst", F.col("_w.averageRating").alias("averageRating"), F.col("observed_at").alias("valid_from"),
        F.col("_w.numVotes").alias("first_votes"), F.col("_w.numVotes").alias("last_votes"), F.lit(1).cast("bigint").alias("observations"),
    )
    hourly = _joined_runs(rows.withColumn("_hour", F.date_trunc("hour", "valid_from")), ["tconst", "_hour"]).drop("_hour")
    periods = _joined_runs(hourly, ["tconst"])
    until = F.lead("valid_from").over(Window.partitionBy("tconst").orderBy("valid_from"))
    return periods.select("tconst", "averageRating", "valid_from", until.alias("valid_to"), "first_votes", "last_votes", "observations")


def _joined_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Runs of each key, in order of valid_from, with neighbours of equal rating joined."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    starts = runs.withColumn("_new", (~F.col("averageRating").eqNullSafe(F.lag("averageRating").over(order))).cast("int"))
    grouped = starts.withColumn("_run", F.sum("_new").over(order)).groupBy(*keys, "_run", "averageRating")
    return grouped.agg(
        F.min("valid_from").alias("valid_from"), F.min_by("first_votes", "valid_from").alias("first_votes"),
        F.max_by("last_votes", "valid_from").alias("last_votes"), F.sum("observations").alias("observations"),
    ).drop("_run")
