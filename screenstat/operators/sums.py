"""Market summaries kept as sums, so that changes can be added and taken away.

``market_sums`` has a row for every value of every dimension (overall, decade,
runtime bin, votes bin, genre) and vote level, a few thousand rows however
large the catalogue.  Two uses follow:

* The catalogue and the ratings are reduced before they are joined.  A title
  id that is repeated on both sides multiplies counts, not rows.
* A summary is brought up to date by the sums of the changed titles alone:
  their old rows are subtracted and their new ones added.  Sums are decimals,
  so the result equals a full rebuild to the last digit.

``profile`` turns sums into the means that the summaries of ``market`` read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenstat.functions.bins import MARKET_RUNTIME_BINS, MARKET_VOTES_BINS
from screenstat.functions.genres import genre_tokens
from screenstat.functions.numbers import stable
from screenstat.functions.time import decade_of
from screenstat.operators import market as mk

# The inner edges of the market's vote bins.
VOTE_THRESHOLDS = (10, 50, 100, 500, 1_000, 5_000, 10_000, 50_000, 100_000, 500_000)
KEYS = ("dim", "key", "level")
# Counts and sums over the rows of a cell: all, with votes, with rating, and with rating and runtime.
MEASURES = {
    "n": "bigint", "n_votes": "bigint", "votes": "decimal(38,0)", "n_rated": "bigint", "ratings": "decimal(38,9)",
    "pairs": "bigint", "x": "decimal(38,0)", "y": "decimal(38,9)", "xx": "decimal(38,0)", "yy": "decimal(38,9)", "xy": "decimal(38,9)",
}


def vote_level(thresholds=VOTE_THRESHOLDS, votes: str = "numVotes") -> Column:
    """How many of the thresholds a vote count reaches; none without votes."""
    return reduce(lambda a, b: a + b, [(F.coalesce(F.col(votes), F.lit(0)) >= t).cast("int") for t in thresholds])


def rating_sums(ratings: DataFrame, thresholds=VOTE_THRESHOLDS, by: tuple[str, ...] = (), single: bool = False) -> DataFrame:
    """Ratings reduced to sums for each title id, vote level and votes bin.

    Ratings count with nine decimals.  ``single`` says that no title id repeats
    within the values of ``by``: each row is then its own sum, and no task has to
    hold its titles in order to group them.
    """
    r, v = F.expr("try_cast(averageRating as decimal(28,9))"), F.col("numVotes")
    rows = ratings.select("tconst", *by, vote_level(thresholds).alias("level"), MARKET_VOTES_BINS.label(v).alias("votes_bin"), v.alias("v"), r.alias("r"))
    rated, votes, squares = F.col("r").isNotNull().alias("rated"), F.col("v").cast("decimal(20,0)"), (F.col("r") * F.col("r")).cast("decimal(28,9)")
    if single:
        counts = F.lit(1).cast("bigint").alias("n"), F.col("v").isNotNull().cast("bigint").alias("n_votes")
        return rows.select("tconst", *by, "level", "votes_bin", rated, *counts, votes.alias("votes"), F.col("r").alias("ratings"), squares.alias("squares"))
    return rows.groupBy("tconst", *by, "level", "votes_bin", rated).agg(
        F.count("*").alias("n"), F.count("v").alias("n_votes"), F.sum(votes).alias("votes"), F.sum("r").alias("ratings"), F.sum(squares).alias("squares"),
    )


def market_sums(basics: DataFrame, ratings: DataFrame, thresholds=VOTE_THRESHOLDS, by: tuple[str, ...] = (), single: bool = False) -> DataFrame:
    """Sums over the catalogue lines left-joined to the ratings by title id.

    Equals sums over the joined rows, but neither side's repeats are joined
    one by one.  There are sums for each value of the ratings' columns ``by``;
    lines without a rating have null there.  ``single`` as in ``rating_sums``.
    """
    lines = basics.groupBy("tconst", "startYear", "runtimeMinutes", "genres").agg(F.count("*").alias("lines"))
    joined = lines.join(rating_sums(ratings, thresholds, by, single), "tconst", "left")
    year, runtime, rated = F.col("startYear"), F.col("runtimeMinutes"), F.coalesce("rated", F.lit(False))

    def entry(dim: str, key: Column, counts: Column) -> Column:
        return F.struct(F.lit(dim).alias("dim"), key.cast("string").alias("key"), counts.alias("counts"))

    entries = F.array(
        entry("overall", F.lit(None), F.lit(True)),
        entry("decade", decade_of(year), rated & year.isNotNull()),
        entry("runtime", MARKET_RUNTIME_BINS.label(runtime), rated & runtime.isNotNull()),
        entry("votes", F.col("votes_bin"), rated & (F.col("n_votes") > 0)),
    )
    tokens = F.transform(F.when(rated & F.col("genres").isNotNull(), genre_tokens("genres")), lambda t: entry("genre", t, F.lit(True)))
    cells = joined.withColumn("cell", F.explode(F.filter(F.concat(entries, F.coalesce(tokens, F.array().cast("array<struct<dim:string,key:string,counts:boolean>>"))), lambda e: e["counts"])))
    # Precisions leave room for nine decimals in every product.
    lines, n = F.col("lines").cast("decimal(10,0)"), F.coalesce("n", F.lit(1)).cast("decimal(15,0)")  # a line without a rating is a row as well
    ratings, squares = F.col("ratings").cast("decimal(22,9)"), F.col("squares").cast("decimal(27,9)")
    minutes, paired = runtime.cast("decimal(10,0)"), rated & runtime.isNotNull()
    total = {
        "n": n * lines, "n_votes": F.col("n_votes") * lines, "votes": F.col("votes").cast("decimal(27,0)") * lines, "n_rated": F.when(rated, n * lines), "ratings": ratings * lines,
        "pairs": F.when(paired, n * lines), "x": F.when(paired, n * lines * minutes), "y": F.when(paired, ratings * lines), "xx": F.when(paired, (n * lines).cast("decimal(16,0)") * minutes * minutes),
        "yy": F.when(paired, squares * lines), "xy": F.when(paired, ratings * (lines * minutes).cast("decimal(15,0)")),
    }
    return _added(cells.select(*by, F.col("cell.dim").alias("dim"), F.col("cell.key").alias("key"), F.coalesce("level", F.lit(0)).alias("level"), *(c.alias(name) for name, c in total.items())), by)


def _added(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return rows.groupBy(*by, *KEYS).agg(*(F.coalesce(F.sum(m), F.lit(0)).cast(kind).alias(m) for m, kind in MEASURES.items()))


def updated_sums(sums: DataFrame, basics: DataFrame, before: DataFrame, after: DataFrame, thresholds=VOTE_THRESHOLDS) -> DataFrame:
    """``sums`` after the titles in ``after`` have changed from their ratings in ``before``.

    Only catalogue lines of changed titles are read into the sums.  Titles
    without a row in ``before`` had no rating.
    """
    touched = basics.join(after.select("tconst").distinct(), "tconst", "left_semi")
    old, new = market_sums(touched, before, thresholds), market_sums(touched, after, thresholds)
    taken = old.select(*KEYS, *((-F.col(m)).cast(kind).alias(m) for m, kind in MEASURES.items()))
    return _added(sums.unionByName(new).unionByName(taken)).where("n > 0")


def profile(sums: DataFrame, thresholds=VOTE_THRESHOLDS, by: tuple[str, ...] = ()) -> DataFrame:
    """For each threshold (min_votes) and cell, the counts and means of all
    rows and of those with so many votes, as ``market.market_profile`` has them."""
    steps = F.array(*[F.struct(F.lit(t).cast("bigint").alias("min_votes"), F.lit(i + 1).alias("reached")) for i, t in enumerate(thresholds)])
    cells = sums.select("*", F.inline(steps))
    hc = F.col("level") >= F.col("reached")
    both = cells.groupBy("min_votes", *by, "dim", "key").agg(*(F.sum(c).alias(f"{m}_{side}") for m in MEASURES for side, c in (("full", F.col(m)), ("hc", F.when(hc, F.col(m))))))

    def of(side: str) -> list[Column]:
        d = lambda m: F.col(f"{m}_{side}").cast("double")
        # A spread this small next to the sum of squares is rounding: the values are all the same.
        spread = lambda a, b, ab: d(ab) - F.try_divide(d(a) * d(b), d("pairs"))
        sxx, syy = spread("x", "x", "xx"), spread("y", "y", "yy")
        corr = F.when((sxx > 1e-12 * d("xx")) & (syy > 1e-12 * d("yy")), spread("x", "y", "xy") / F.sqrt(sxx * syy))
        return [
            F.coalesce(F.col(f"n_{side}"), F.lit(0)).alias(f"n_{side}"), F.try_divide(d("ratings"), d("n_rated")).alias(f"mean_{side}"), F.try_divide(d("votes"), d("n_votes")).alias(f"votes_{side}"),
            F.coalesce(F.col(f"pairs_{side}"), F.lit(0)).alias(f"pairs_{side}"), corr.alias(f"corr_{side}"),
        ]

    return both.select("min_votes", *by, "dim", "key", *of("full"), *of("hc"))


def summaries(sums: DataFrame) -> dict[str, DataFrame]:
    """The genre, decade, runtime-bin and votes-bin summaries, with the rules of
    the functions of the same names in ``market``."""
    means = profile(sums, VOTE_THRESHOLDS[:1])
    named = lambda dim, name, kind="string": means.where(F.col("dim") == dim).select(
        F.col("key").cast(kind).alias(name), F.col("n_full").alias("title_count"), F.col("mean_full").alias("mean_rating"), F.col("votes_full").alias("mean_votes")
    )
    bins = lambda dim, name, spec: mk.dense_bins(means, dim, spec, name).where("input_full > 0").orderBy("bin_pos").select(name, F.col("n_full").alias("title_count"), F.col("mean_full").alias("mean_rating"), F.col("votes_full").alias("mean_votes"))
    return {
        "genre_summary": named("genre", "genre").orderBy(stable("mean_rating").desc(), F.desc("title_count"), "genre"),
        "decade_summary": named("decade", "decade", "int").orderBy("decade"),
        "runtime_bin_summary": bins("runtime", "runtime_bin", MARKET_RUNTIME_BINS),
        "votes_bin_summary": bins("votes", "votes_bin", MARKET_VOTES_BINS).drop("mean_votes"),
    }


def threshold_sweep(means: DataFrame, thresholds=VOTE_THRESHOLDS) -> DataFrame:
    """The checks of ``market.robustness_summary`` at every vote threshold.

    ``means`` comes from ``profile``.  Seven rows for each threshold, with null
    values where a cohort is empty.
    """
    cell, ours = F.col("dim"), F.col("n_hc") > 0
    enough = (F.col("n_full") >= mk.GENRE_SUPPORT) & (F.col("n_hc") >= mk.GENRE_SUPPORT)
    # A bin counts on either side; a decade or genre only where both sides have it.
    compared = F.when(cell == "genre", enough).when(cell == "decade", ours).otherwise(F.col("key").isNotNull() | (cell == "overall"))
    side = lambda c: F.avg(F.when(compared, F.col(c)))
    gaps = means.groupBy("min_votes", "dim").agg(
        F.sum("n_hc").alias("n"), side("mean_full").alias("full"), side("mean_hc").alias("hc"), F.avg(F.when(compared, F.abs(F.col("mean_full") - F.col("mean_hc")))).alias("diff"),
        F.max("corr_full").alias("corr_full"), F.max("corr_hc").alias("corr_hc"),
    )
    names = {
        "overall": ("overall_mean_rating_diff", mk.RATING_GAP), "genre": ("genre_mean_abs_diff", mk.RATING_GAP), "decade": ("decade_mean_abs_diff", mk.RATING_GAP),
        "runtime": ("runtime_bin_mean_abs_diff", mk.RATING_GAP), "votes": ("votes_bin_mean_abs_diff", mk.VOTES_BIN_GAP),
    }
    found = []
    for dim, (metric, _) in names.items():
        rows = gaps.where((cell == dim) & (F.lit(dim == "overall") | (F.col("n") > 0)))
        found.append(rows.select("min_votes", F.lit(metric).alias("metric"), F.col("full").alias("full_value"), F.col("hc").alias("hc_value"), F.col("diff").alias("abs_diff")))
    found.append(gaps.where(cell == "overall").select("min_votes", F.lit("runtime_rating_corr_diff"), "corr_full", "corr_hc", F.abs(F.col("corr_full") - F.col("corr_hc"))))
    ranks = means.where(cell == "genre")
    for s in ("full", "hc"):
        order = Window.partitionBy("min_votes").orderBy((F.col(f"n_{s}") >= mk.GENRE_SUPPORT).desc(), stable(f"mean_{s}").desc(), "key")
        ranks = ranks.withColumn(f"rank_{s}", F.when(F.col(f"n_{s}") >= mk.GENRE_SUPPORT, F.row_number().over(order)))
    shift = ranks.where(f"rank_full <= {mk.TOP_GENRES} and rank_hc <= {mk.TOP_GENRES}").groupBy("min_votes").agg(F.max(F.abs(F.col("rank_full") - F.col("rank_hc"))).alias("shift"))
    found.append(shift.select("min_votes", F.lit("genre_top10_rank_shift_max"), F.lit(0.0), F.lit(0.0), F.col("shift").cast("double")))
    limits = {metric: gap for metric, gap in names.values()} | {"runtime_rating_corr_diff": mk.CORR_GAP, "genre_top10_rank_shift_max": mk.RANK_SHIFT_GAP}
    grid = means.sparkSession.createDataFrame([(t, m, float(gap)) for t in thresholds for m, gap in limits.items()], "min_votes bigint, metric string, threshold double")
    rows = grid.join(reduce(DataFrame.unionAll, found), ["min_votes", "metric"], "left")
    zero = lambda c: F.when(F.col("metric") == "genre_top10_rank_shift_max", F.lit(0.0)).otherwise(F.col(c)).alias(c)
    diff = F.when(F.col("abs_diff") < 1e-9, 0.0).otherwise(F.col("abs_diff"))
    return rows.select("min_votes", "metric", zero("full_value"), zero("hc_value"), diff.alias("abs_diff"), "threshold", F.coalesce(stable("abs_diff") > F.col("threshold"), F.lit(False)).alias("changed_flag")).orderBy("min_votes", "metric")
