"""Market summaries over the titles table and their robustness checks.

Two cohorts are compared throughout: all titles, and the high-confidence (hc)
cohort of rows with at least ``hc_threshold`` votes (a null count as 0).
Rather than filtering titles twice and joining two summaries, every
aggregate carries both cohorts at once (``avg(when(hc, rating))``), so each
comparison is a single pass with one small shuffle of partial aggregates.

Genre statistics count token rows: a title with ``Comedy,Comedy`` adds two
Comedy rows, ``Unknown`` counts, and repeated title rows count each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenstat.functions.bins import MARKET_RUNTIME_BINS, MARKET_VOTES_BINS, BinSpec
from screenstat.functions.genres import genre_tokens
from screenstat.functions.numbers import stable
from screenstat.functions.time import decade_of
from screenstat.session import checkpointed

HC_THRESHOLD = 1000
GENRE_SUPPORT = 30
DECADE_GENRE_SUPPORT = 20
RATING_GAP = 0.2
VOTES_BIN_GAP = 0.15
CORR_GAP = 0.1
RANK_SHIFT_GAP = 3
TOP_GENRES = 10


def hc_flag(threshold: int = HC_THRESHOLD) -> Column:
    return F.coalesce(F.col("numVotes"), F.lit(0)) >= threshold


def rated_genre_rows(titles: DataFrame, hc_threshold: int = HC_THRESHOLD, with_year: bool = False) -> DataFrame:
    """One row per genre token of a rated title, with the hc flag.

    Null filters run before the explode so they reach the scan.
    """
    df = titles.where(F.col("averageRating").isNotNull() & F.col("genres").isNotNull())
    if with_year:
        df = df.where(F.col("startYear").isNotNull())
    return df.select(
        F.explode(genre_tokens("genres")).alias("genre"),
        "averageRating",
        "numVotes",
        "startYear",
        hc_flag(hc_threshold).alias("hc"),
    )


def _cohort_aggs(rating="averageRating", votes="numVotes") -> list[Column]:
    r, v, hc = F.col(rating), F.col(votes), F.col("hc")
    return [
        F.count("*").alias("n_full"),
        F.avg(r).alias("mean_full"),
        F.avg(v).alias("votes_full"),
        F.count_if(hc).alias("n_hc"),
        F.avg(F.when(hc, r)).alias("mean_hc"),
        F.avg(F.when(hc, v)).alias("votes_hc"),
    ]


def genre_cohorts(titles: DataFrame, hc_threshold: int = HC_THRESHOLD) -> DataFrame:
    """Per genre token: count, mean rating and mean votes for both cohorts."""
    return rated_genre_rows(titles, hc_threshold).groupBy("genre").agg(*_cohort_aggs())


def genre_summary(titles: DataFrame) -> DataFrame:
    """Mean rating, mean votes and token-row count per genre over rated titles."""
    g = rated_genre_rows(titles).groupBy("genre").agg(
        F.count("*").alias("title_count"),
        F.avg("averageRating").alias("mean_rating"),
        F.avg("numVotes").alias("mean_votes"),
    )
    return g.orderBy(stable("mean_rating").desc(), F.col("title_count").desc(), "genre")


def stage1_genre_top10(titles: DataFrame, k: int = 10) -> DataFrame:
    """The ten best-rated genres, no minimum support (a distributed top-k)."""
    return genre_summary(titles).limit(k)


# ---------------------------------------------------------------------------
# One-pass dimensional profile: overall, decade, runtime bin and votes bin.
# ---------------------------------------------------------------------------

DIMENSIONS = ("overall", "decade", "runtime", "votes")


def market_profile(
    titles: DataFrame,
    dims=DIMENSIONS,
    hc_threshold: int = HC_THRESHOLD,
    runtime_bins: BinSpec = MARKET_RUNTIME_BINS,
    votes_bins: BinSpec = MARKET_VOTES_BINS,
) -> DataFrame:
    """Per (dim, key): both cohorts' count, mean rating and mean votes.

    Each title row emits one entry per dimension it qualifies for, so every
    requested dimension comes out of one scan and one aggregate.  Qualifying
    rows outside all bins get a null key; they count towards the dimension's
    input but belong to no bin.  The ``overall`` entry carries every row,
    rated or not, and the runtime/rating regression moments.  The ``genre``
    dimension emits one entry per genre token of a rated title, so genre
    statistics count token rows.
    """
    r, v, y, m = (F.col(c) for c in ("averageRating", "numVotes", "startYear", "runtimeMinutes"))

    def entry(dim: str, key: Column, qualifies: Column) -> Column:
        return F.struct(F.lit(dim).alias("dim"), key.cast("string").alias("key"), qualifies.alias("ok"))

    entries = []
    if "overall" in dims:
        entries.append(entry("overall", F.lit(None), F.lit(True)))
    if "decade" in dims:
        entries.append(entry("decade", decade_of(y), y.isNotNull() & r.isNotNull()))
    if "runtime" in dims:
        entries.append(entry("runtime", runtime_bins.label(m), m.isNotNull() & r.isNotNull()))
    if "votes" in dims:
        entries.append(entry("votes", votes_bins.label(v), v.isNotNull() & r.isNotNull()))
    all_entries = F.array(*entries)
    if "genre" in dims:
        rated = r.isNotNull() & F.col("genres").isNotNull()
        tokens = F.transform(
            F.when(rated, genre_tokens("genres")).otherwise(F.array().cast("array<string>")),
            lambda t: entry("genre", t, F.lit(True)),
        )
        all_entries = F.concat(all_entries, tokens) if entries else tokens
    rows = titles.select(
        r, v, m, hc_flag(hc_threshold).alias("hc"),
        F.explode(F.filter(all_entries, lambda e: e["ok"])).alias("d"),
    ).select("d.dim", "d.key", "averageRating", "numVotes", "runtimeMinutes", "hc")
    hc = F.col("hc")
    r_hc, m_hc = F.when(hc, r), F.when(hc, m)
    return rows.groupBy("dim", "key").agg(
        *_cohort_aggs(),
        F.count_if(m.isNotNull() & r.isNotNull()).alias("pairs_full"),
        F.count_if(hc & m.isNotNull() & r.isNotNull()).alias("pairs_hc"),
        F.try_divide(F.regr_sxy(r, m), F.sqrt(F.regr_sxx(r, m) * F.regr_syy(r, m))).alias("corr_full"),
        F.try_divide(F.regr_sxy(r_hc, m_hc), F.sqrt(F.regr_sxx(r_hc, m_hc) * F.regr_syy(r_hc, m_hc))).alias("corr_hc"),
    )


def genre_cohorts_from(profile: DataFrame) -> DataFrame:
    return profile.where(F.col("dim") == "genre").select(
        F.col("key").alias("genre"), "n_full", "mean_full", "votes_full", "n_hc", "mean_hc", "votes_hc"
    )


_STATS = ("n_full", "mean_full", "votes_full", "n_hc", "mean_hc", "votes_hc")


def dense_bins(profile: DataFrame, dim: str, spec: BinSpec, label_name: str) -> DataFrame:
    """All bins of ``spec`` for one dimension, in bin order, with the
    dimension's qualifying-row totals.

    One conditional aggregate over the dimension's profile rows (at most one
    per bin plus one for out-of-range values) yields a single row, which is
    unpivoted into the bins: no join, one small exchange.  A dimension without
    profile rows gives null totals.
    """
    stats = profile.where(F.col("dim") == dim)
    aggs = [F.sum("n_full").alias("input_full"), F.sum("n_hc").alias("input_hc")]
    for i, label in enumerate(spec.labels):
        here = F.col("key") == label
        aggs += [F.max(F.when(here, F.col(c))).alias(f"{c}_{i}") for c in _STATS]
    one = stats.agg(*aggs)
    bins = [
        F.struct(
            F.lit(label).alias(label_name),
            F.lit(i).alias("bin_pos"),
            *[F.col(f"{c}_{i}").alias(c) for c in _STATS],
        )
        for i, label in enumerate(spec.labels)
    ]
    rows = one.select("input_full", "input_hc", F.inline(F.array(*bins)))
    return rows.select(
        label_name, "bin_pos", "input_full", "input_hc",
        F.coalesce("n_full", F.lit(0)).cast("bigint").alias("n_full"), "mean_full", "votes_full",
        F.coalesce("n_hc", F.lit(0)).cast("bigint").alias("n_hc"), "mean_hc", "votes_hc",
    )


def decade_summary(titles: DataFrame) -> DataFrame:
    p = market_profile(titles, dims=("decade",))
    return p.select(
        F.col("key").cast("int").alias("decade"),
        F.col("n_full").cast("bigint").alias("title_count"),
        F.col("mean_full").alias("mean_rating"),
        F.col("votes_full").alias("mean_votes"),
    ).orderBy("decade")


def runtime_bin_summary(titles: DataFrame, spec: BinSpec = MARKET_RUNTIME_BINS) -> DataFrame:
    d = dense_bins(market_profile(titles, dims=("runtime",), runtime_bins=spec), "runtime", spec, "runtime_bin")
    return d.where(F.col("input_full") > 0).orderBy("bin_pos").select(
        "runtime_bin",
        F.col("n_full").alias("title_count"),
        F.col("mean_full").alias("mean_rating"),
        F.col("votes_full").alias("mean_votes"),
    )


def votes_bin_summary(titles: DataFrame, spec: BinSpec = MARKET_VOTES_BINS) -> DataFrame:
    d = dense_bins(market_profile(titles, dims=("votes",), votes_bins=spec), "votes", spec, "votes_bin")
    return d.where(F.col("input_full") > 0).orderBy("bin_pos").select(
        "votes_bin", F.col("n_full").alias("title_count"), F.col("mean_full").alias("mean_rating")
    )


def subset_comparison(titles: DataFrame, hc_threshold: int = HC_THRESHOLD) -> DataFrame:
    """Row count, mean rating and mean votes of all titles and of the hc cohort."""
    p = market_profile(titles, dims=("overall",), hc_threshold=hc_threshold)
    return _subset_rows(p, hc_threshold)


def _overall(profile: DataFrame) -> DataFrame:
    """The line over all titles: one row, with zero counts when there are none."""
    measures = [c for c in profile.columns if c.endswith(("_full", "_hc"))]
    line = profile.where(F.col("dim") == "overall").agg(*(F.first(c).alias(c) for c in measures))
    return line.withColumns({c: F.coalesce(c, F.lit(0)) for c in measures if c.startswith(("n_", "pairs_"))})


def _subset_rows(profile: DataFrame, hc_threshold: int) -> DataFrame:
    o = _overall(profile)
    return o.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("full").alias("subset"),
                    F.col("n_full").cast("bigint").alias("rows"),
                    F.col("mean_full").alias("mean_rating"),
                    F.col("votes_full").alias("mean_votes"),
                ),
                F.struct(
                    F.lit(f"numVotes>={hc_threshold}").alias("subset"),
                    F.col("n_hc").cast("bigint").alias("rows"),
                    F.col("mean_hc").alias("mean_rating"),
                    F.col("votes_hc").alias("mean_votes"),
                ),
            )
        )
    )


def runtime_rating_corr(titles: DataFrame, hc_threshold: int = HC_THRESHOLD) -> DataFrame:
    """Pearson r of runtime and rating per cohort, over complete pairs.

    Written as sxy / sqrt(sxx * syy) with a null-safe division, so fewer than
    two pairs or a constant variable give null instead of an error.
    """
    p = market_profile(titles, dims=("overall",), hc_threshold=hc_threshold)
    return _corr_rows(p)


def _corr_rows(profile: DataFrame) -> DataFrame:
    o = _overall(profile)
    return o.select(
        F.inline(
            F.array(
                F.struct(F.lit("full").alias("cohort"), F.col("pairs_full").cast("bigint").alias("pairs"),
                         F.col("corr_full").alias("corr")),
                F.struct(F.lit("hc").alias("cohort"), F.col("pairs_hc").cast("bigint").alias("pairs"),
                         F.col("corr_hc").alias("corr")),
            )
        )
    )


def _gap(a: str = "mean_rating_full", b: str = "mean_rating_hc") -> Column:
    return F.abs(F.col(a) - F.col(b))


def compare_genres_from(cohorts: DataFrame, min_titles: int = GENRE_SUPPORT) -> DataFrame:
    c = cohorts.where((F.col("n_full") >= min_titles) & (F.col("n_hc") >= min_titles))
    return c.select(
        "genre",
        F.col("mean_full").alias("mean_rating_full"),
        F.col("mean_hc").alias("mean_rating_hc"),
    ).withColumn("abs_diff", _gap())


def compare_genres(titles: DataFrame, min_titles: int = GENRE_SUPPORT, hc_threshold: int = HC_THRESHOLD) -> DataFrame:
    """Per genre with enough support in both cohorts: both mean ratings and the gap."""
    return compare_genres_from(genre_cohorts(titles, hc_threshold), min_titles).orderBy(
        stable("mean_rating_full").desc(), "genre"
    )


def top_compared_genres(titles: DataFrame, k: int = 12) -> DataFrame:
    return compare_genres(titles).limit(k)


def _compare_decades_from(profile: DataFrame) -> DataFrame:
    d = profile.where((F.col("dim") == "decade") & (F.col("n_hc") > 0))
    return d.select(
        F.col("key").cast("int").alias("decade"),
        F.col("mean_full").alias("mean_rating_full"),
        F.col("mean_hc").alias("mean_rating_hc"),
    ).withColumn("abs_diff", _gap())


def compare_decades(titles: DataFrame, hc_threshold: int = HC_THRESHOLD) -> DataFrame:
    p = market_profile(titles, dims=("decade",), hc_threshold=hc_threshold)
    return _compare_decades_from(p).orderBy("decade")


def _compare_bins_from(profile: DataFrame, dim: str, spec: BinSpec, label_name: str) -> DataFrame:
    d = dense_bins(profile, dim, spec, label_name)
    return (
        d.where((F.col("input_full") > 0) & (F.col("input_hc") > 0))
        .select(
            label_name,
            "bin_pos",
            F.col("mean_full").alias("mean_rating_full"),
            F.col("mean_hc").alias("mean_rating_hc"),
        )
        .withColumn("abs_diff", _gap())
    )


def compare_runtime_bins(titles: DataFrame, hc_threshold: int = HC_THRESHOLD) -> DataFrame:
    p = market_profile(titles, dims=("runtime",), hc_threshold=hc_threshold)
    return _compare_bins_from(p, "runtime", MARKET_RUNTIME_BINS, "runtime_bin").orderBy("bin_pos").drop("bin_pos")


def compare_votes_bins(titles: DataFrame, hc_threshold: int = HC_THRESHOLD) -> DataFrame:
    p = market_profile(titles, dims=("votes",), hc_threshold=hc_threshold)
    return _compare_bins_from(p, "votes", MARKET_VOTES_BINS, "votes_bin").orderBy("bin_pos").drop("bin_pos")


def _top_ranked(cohorts: DataFrame, side: str, min_titles: int, k: int) -> DataFrame:
    """Top ``k`` supported genres of one cohort, numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k, so only k rows reach
    the single-partition numbering window.
    """
    top = (
        cohorts.where(F.col(f"n_{side}") >= min_titles)
        .orderBy(stable(f"mean_{side}").desc(), "genre")
        .limit(k)
        .select("genre", stable(f"mean_{side}").alias("_m"))
    )
    w = Window.orderBy(F.col("_m").desc(), "genre")
    return top.select("genre", F.row_number().over(w).alias(f"rank_{side}"))


def max_rank_shift_from(cohorts: DataFrame, min_titles: int = GENRE_SUPPORT, k: int = TOP_GENRES) -> DataFrame:
    both = _top_ranked(cohorts, "full", min_titles, k).join(_top_ranked(cohorts, "hc", min_titles, k), "genre")
    return both.agg(
        F.max(F.abs(F.col("rank_full") - F.col("rank_hc"))).cast("int").alias("max_shift"),
        F.count("*").cast("int").alias("n_common"),
    )


def max_rank_shift(titles: DataFrame, min_titles: int = GENRE_SUPPORT, k: int = TOP_GENRES,
                   hc_threshold: int = HC_THRESHOLD) -> DataFrame:
    """Largest rank change among genres in both cohorts' top ten."""
    return max_rank_shift_from(genre_cohorts(titles, hc_threshold), min_titles, k)


def _metric(name: str, df: DataFrame, full: Column, hc: Column, diff: Column, threshold: float) -> DataFrame:
    return df.select(
        F.lit(name).alias("metric"),
        full.cast("double").alias("full_value"),
        hc.cast("double").alias("hc_value"),
        diff.cast("double").alias("abs_diff"),
        F.lit(float(threshold)).alias("threshold"),
    )


def robustness_summary(
    titles: DataFrame,
    hc_threshold: int = HC_THRESHOLD,
    min_genre_titles: int = GENRE_SUPPORT,
    rating_gap: float = RATING_GAP,
    votes_bin_gap: float = VOTES_BIN_GAP,
    corr_gap: float = CORR_GAP,
    rank_shift_gap: float = RANK_SHIFT_GAP,
) -> DataFrame:
    """Seven stability checks between all titles and the hc cohort.

    Titles are read once: one exploded aggregate yields every dimension,
    genre tokens included, both cohorts at once.  That profile has a row per
    genre, decade and bin, a few hundred rows whatever the catalogue size,
    and is checkpointed so the metrics below read it instead of rescanning
    titles.  The four mean-gap metrics come from one aggregate over the
    stacked comparisons; each averages its own non-null values.
    """
    profile = checkpointed(market_profile(titles, DIMENSIONS + ("genre",), hc_threshold=hc_threshold))
    cohorts = genre_cohorts_from(profile)
    compared = [
        ("genre_mean_abs_diff", compare_genres_from(cohorts, min_genre_titles), rating_gap),
        ("decade_mean_abs_diff", _compare_decades_from(profile), rating_gap),
        ("runtime_bin_mean_abs_diff",
         _compare_bins_from(profile, "runtime", MARKET_RUNTIME_BINS, "runtime_bin"), rating_gap),
        ("votes_bin_mean_abs_diff",
         _compare_bins_from(profile, "votes", MARKET_VOTES_BINS, "votes_bin"), votes_bin_gap),
    ]
    stacked = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("_m"), "mean_rating_full", "mean_rating_hc", "abs_diff") for name, df, _ in compared
    ])
    aggs = []
    for i, (name, _, _) in enumerate(compared):
        mine = F.col("_m") == name
        aggs += [
            F.avg(F.when(mine, F.col("mean_rating_full"))).alias(f"f{i}"),
            F.avg(F.when(mine, F.col("mean_rating_hc"))).alias(f"h{i}"),
            F.avg(F.when(mine, F.col("abs_diff"))).alias(f"d{i}"),
        ]
    means = stacked.agg(*aggs).select(F.inline(F.array(*[
        F.struct(
            F.lit(name).alias("metric"),
            F.col(f"f{i}").cast("double").alias("full_value"),
            F.col(f"h{i}").cast("double").alias("hc_value"),
            F.col(f"d{i}").cast("double").alias("abs_diff"),
            F.lit(float(t)).alias("threshold"),
        )
        for i, (name, _, t) in enumerate(compared)
    ])))
    overall = _overall(profile).select(F.inline(F.array(
        F.struct(
            F.lit("overall_mean_rating_diff").alias("metric"),
            F.col("mean_full").cast("double").alias("full_value"),
            F.col("mean_hc").cast("double").alias("hc_value"),
            _gap("mean_full", "mean_hc").cast("double").alias("abs_diff"),
            F.lit(float(rating_gap)).alias("threshold"),
        ),
        F.struct(
            F.lit("runtime_rating_corr_diff").alias("metric"),
            F.col("corr_full").cast("double").alias("full_value"),
            F.col("corr_hc").cast("double").alias("hc_value"),
            _gap("corr_full", "corr_hc").cast("double").alias("abs_diff"),
            F.lit(float(corr_gap)).alias("threshold"),
        ),
    )))
    shift = _metric("genre_top10_rank_shift_max", max_rank_shift_from(cohorts, min_genre_titles),
                    F.lit(0.0), F.lit(0.0), F.col("max_shift"), rank_shift_gap)
    out = overall.unionByName(means).unionByName(shift)
    flag = F.coalesce(stable("abs_diff") > F.col("threshold"), F.lit(False))
    return out.withColumn("changed_flag", flag)


def decade_genre_summary(titles: DataFrame, hc_threshold: int = HC_THRESHOLD) -> DataFrame:
    rows = rated_genre_rows(titles, hc_threshold, with_year=True).withColumn("decade", decade_of("startYear"))
    return rows.groupBy("decade", "genre").agg(
        F.count("*").alias("title_count"), F.avg("averageRating").alias("mean_rating")
    )


def decade_top_genre_by_count(titles: DataFrame) -> DataFrame:
    """Per decade, the genre with most token rows; ties to the higher mean, then genre.

    The window runs over the (decade, genre) summary, which is bounded by the
    number of decades times the genre vocabulary, not by the titles.
    """
    s = decade_genre_summary(titles)
    w = Window.partitionBy("decade").orderBy(F.col("title_count").desc(), stable("mean_rating").desc(), "genre")
    return s.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r").orderBy("decade")


def decade_top_genre_by_rating(titles: DataFrame, min_titles: int = DECADE_GENRE_SUPPORT) -> DataFrame:
    s = decade_genre_summary(titles).where(F.col("title_count") >= min_titles)
    w = Window.partitionBy("decade").orderBy(stable("mean_rating").desc(), F.col("title_count").desc(), "genre")
    return s.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r").orderBy("decade")


def decade_genre_robustness(titles: DataFrame, min_titles: int = DECADE_GENRE_SUPPORT,
                            hc_threshold: int = HC_THRESHOLD, rating_gap: float = RATING_GAP) -> DataFrame:
    """Per (decade, genre) with enough support in both cohorts: both means, the
    gap and whether it exceeds the rating threshold."""
    rows = rated_genre_rows(titles, hc_threshold, with_year=True).withColumn("decade", decade_of("startYear"))
    c = rows.groupBy("decade", "genre").agg(*_cohort_aggs())
    c = c.where((F.col("n_full") >= min_titles) & (F.col("n_hc") >= min_titles))
    return c.select(
        "decade", "genre",
        F.col("mean_full").alias("mean_rating_full"),
        F.col("mean_hc").alias("mean_rating_hc"),
    ).withColumn("abs_diff", _gap()).withColumn(
        "changed_flag", F.coalesce(stable("abs_diff") > F.lit(rating_gap), F.lit(False))
    )


def rating_trend_by_genre(titles: DataFrame) -> DataFrame:
    """Per genre, the least-squares line of rating against start year and its r².

    Built from the regression moments Spark aggregates natively in one pass
    (count, means, sxx, syy, sxy), so the fit never gathers a genre's rows.
    """
    rows = rated_genre_rows(titles, with_year=True)
    x, y = F.col("startYear").cast("double"), F.col("averageRating")
    g = rows.groupBy("genre").agg(
        F.count("*").alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    r2 = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.pow(F.col("sxy"), 2) / (F.col("sxx") * F.col("syy")))
    return g.select(
        "genre",
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )


def approx_distinct_titles_by_genre(titles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct title ids per genre token, rated or not (HyperLogLog++).

    The sketch keeps a fixed few kilobytes per genre, so the estimate holds
    when a genre's ids would not fit one task's memory.
    """
    rows = titles.where(F.col("genres").isNotNull()).select(
        F.explode(genre_tokens("genres")).alias("genre"), "tconst"
    )
    return rows.groupBy("genre").agg(F.approx_count_distinct("tconst", rsd).cast("bigint").alias("titles_est"))


def approx_genre_rating_quantiles(titles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate rating quartiles per genre (Greenwald-Khanna summaries
    merged across partitions), with the exact token-row count."""
    rows = rated_genre_rows(titles)
    q = F.percentile_approx("averageRating", [0.25, 0.5, 0.75], accuracy)
    g = rows.groupBy("genre").agg(F.count("*").alias("n"), q.alias("q"))
    return g.select(
        "genre",
        F.col("n").cast("bigint").alias("n"),
        F.col("q")[0].alias("rating_p25"),
        F.col("q")[1].alias("rating_p50"),
        F.col("q")[2].alias("rating_p75"),
    )
