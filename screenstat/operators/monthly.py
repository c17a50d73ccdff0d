"""The market at the end of every month of the rating feed.

A month differs from the one before by the titles whose latest observation
changed.  So each value of a title enters the sums in its first month and
leaves them in the month of the next value: the catalogue is read once for all
months, and months are then told apart by running totals over a few thousand
sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenstat.functions.bins import MARKET_RUNTIME_BINS, MARKET_VOTES_BINS, BinSpec
from screenstat.functions.time import utc_month
from screenstat.operators import sums as ms
from screenstat.operators.feed import usable

# Feed rows for each part in which titles are put in order of months.
ROWS_IN_PART = 500_000
NAMES = ("genre_summary", "decade_summary", "runtime_bin_summary", "votes_bin_summary")


def feed_months(feed: DataFrame) -> list:
    """The months in which usable rows were observed, in order."""
    months = usable(feed).select(utc_month("observed_at").alias("month")).where("month is not null").distinct()
    return sorted(r.month for r in months.collect())


def monthly_values(base: DataFrame, feed: DataFrame, first) -> DataFrame:
    """Each title's rating and votes by the month they hold from, and the
    month the next ones do (``until``, null for the last).

    Within a month the latest observation counts.  Values of ``base`` hold
    from the month ``first``, unless that has an observation.  The number of
    parts grows with the feed, so that a task's share of it doesn't.
    """
    seen = F.struct("observed_at", "received_at", "numVotes", "averageRating")
    none = F.struct(F.lit(None).cast("timestamp_ntz").alias("observed_at"), F.lit(None).cast("timestamp_ntz").alias("received_at"), "numVotes", "averageRating")
    rows = usable(feed).where("observed_at is not null").select("tconst", utc_month("observed_at").alias("month"), seen.alias("seen"))
    rows = rows.unionByName(base.select("tconst", F.lit(first).cast("date").alias("month"), none.alias("seen")))
    parts = max(int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")), feed.count() // ROWS_IN_PART)
    last = rows.groupBy("tconst", "month").agg(F.max("seen").alias("seen")).repartition(parts, "tconst")
    until = F.lead("month").over(Window.partitionBy("tconst").orderBy("month"))
    return last.select("tconst", F.col("seen.averageRating").alias("averageRating"), F.col("seen.numVotes").alias("numVotes"), "month", until.alias("until"))


def monthly_sums(basics: DataFrame, values: DataFrame, months: list) -> DataFrame:
    """``sums.market_sums`` as of the end of each of ``months``."""
    change = F.filter(F.array(F.struct("month", F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign"))), lambda c: c["month"].isNotNull())
    changes = ms.market_sums(basics, values.select("tconst", "averageRating", "numVotes", F.inline(change)), by=("month", "sign"), single=True).where("month is not null")
    # Every change counts in its month and all later ones.
    later = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: m >= F.col("month"))
    signed = [(F.col(m) * F.col("sign")).cast(kind).alias(m) for m, kind in ms.MEASURES.items()]
    # Added up by month first, so that only a few thousand rows are repeated.
    by_month = changes.select("month", *ms.KEYS, *signed).groupBy("month", *ms.KEYS).agg(*[F.sum(m).cast(kind).alias(m) for m, kind in ms.MEASURES.items()])
    spread = by_month.select(F.explode(later).alias("as_of"), *ms.KEYS, *ms.MEASURES)
    return spread.groupBy(F.col("as_of").alias("month"), *ms.KEYS).agg(*[F.sum(m).cast(kind).alias(m) for m, kind in ms.MEASURES.items()]).where("n > 0")


def monthly_summaries(sums: DataFrame) -> dict[str, DataFrame]:
    """The four market summaries with a column ``month`` in front."""
    means = ms.profile(sums, ms.VOTE_THRESHOLDS[:1], ("month",))
    stats = [F.col("n_full").alias("title_count"), F.col("mean_full").alias("mean_rating"), F.col("votes_full").alias("mean_votes")]
    of = lambda dim: means.where(F.col("dim") == dim)

    def bins(dim: str, name: str, spec: BinSpec) -> DataFrame:
        """All bins of each month that has rated titles for them, at most a dozen a month."""
        filled = F.map_from_entries(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", F.struct(*stats)))))
        rows = of(dim).groupBy("month").agg(filled.alias("filled")).select("month", "filled", F.explode(spec.all_labels()).alias(name))
        cell = F.try_element_at("filled", F.col(name))
        return rows.select("month", name, F.coalesce(cell["title_count"], F.lit(0)).alias("title_count"), cell["mean_rating"].alias("mean_rating"), cell["mean_votes"].alias("mean_votes"))

    return {
        "genre_summary": of("genre").select("month", F.col("key").alias("genre"), *stats),
        "decade_summary": of("decade").select("month", F.col("key").cast("int").alias("decade"), *stats),
        "runtime_bin_summary": bins("runtime", "runtime_bin", MARKET_RUNTIME_BINS),
        "votes_bin_summary": bins("votes", "votes_bin", MARKET_VOTES_BINS).drop("mean_votes"),
    }
