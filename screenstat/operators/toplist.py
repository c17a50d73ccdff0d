"""Top lists: cleaning crawled ranked lists, enriching them from the catalogue,
and profiling each crawl's list against the market.

Every summary is per ``crawl_id``.  A crawl's list is bounded by its title
limit, so per-crawl windows and exact percentiles work on at most a few
thousand rows each, while the number of crawls is free to grow: all of them
are processed together, partitioned by crawl.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from screenstat.functions.bins import TOP_RUNTIME_BINS, TOP_VOTES_BINS, BinSpec
from screenstat.functions.genres import genre_tokens, known_genre_tokens
from screenstat.functions.numbers import stable, with_numbers
from screenstat.functions.text import is_title_id, strip_ws
from screenstat.functions.time import decade_of
from screenstat.sources.dumps import conform_columns
from screenstat.sources.tables import LIST_COLUMNS

LIST_OUTPUT = ("crawl_id",) + LIST_COLUMNS
ENRICHED_COLUMNS = (
    "crawl_id", "rank", "tconst", "title", "titleType", "startYear", "runtimeMinutes",
    "genres", "averageRating", "numVotes", "title_url", "decade",
)
PREFERRED_BIN_SUPPORT = 20


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------

def clean_ranked_list(raw: DataFrame) -> DataFrame:
    """One row per (crawl_id, valid title id) at its best rank, ranks renumbered.

    Numbers follow the number rule; ids are stripped and must be ``tt`` plus
    ASCII digits.  Of several rows of an id, the lowest parsed rank wins (null
    last), then the row whose raw texts are smallest.  The choice is a
    ``min`` over a struct, an aggregate with map-side combining, so even an id
    repeated many times never gathers in one place.  Titles are stripped, null
    becoming empty, and ranks are renumbered 1..n per crawl by (parsed rank,
    tconst).
    """
    df = conform_columns(raw, LIST_OUTPUT, {"crawl_id": "bigint"}).where(F.col("crawl_id").isNotNull())
    # Lists written by this library are typed; raw crawler lists are text.
    df = df.select("crawl_id", *[F.col(c).cast("string").alias(c) for c in LIST_COLUMNS])
    df = df.withColumn("_id", strip_ws("tconst")).where(F.col("_id").isNotNull() & is_title_id("_id"))
    df = with_numbers(df.withColumn("_rank", F.col("rank")), {"_rank": LongType()})
    raw_texts = ("title", "titleType", "year", "runtimeMinutes", "genres", "averageRating", "numVotes", "title_url")
    order_fields = _nulls_last(F.col("_rank"))
    for c in raw_texts:
        order_fields += _nulls_last(F.col(c))
    keyed = [f.alias(f"_o{i}") for i, f in enumerate(order_fields)]
    best = df.groupBy("crawl_id", "_id").agg(F.min(F.struct(*keyed)).alias("_best"))
    flat = best.select(
        "crawl_id",
        F.col("_id").alias("tconst"),
        F.col("_best._o1").alias("_rank"),
        *[F.col(f"_best._o{3 + 2 * i}").alias(c) for i, c in enumerate(raw_texts)],
    )
    typed = with_numbers(
        flat.withColumn("title", F.coalesce(strip_ws("title"), F.lit(""))),
        {"year": IntegerType(), "runtimeMinutes": IntegerType(), "averageRating": DoubleType(), "numVotes": LongType()},
    )
    w = Window.partitionBy("crawl_id").orderBy(F.col("_rank").asc_nulls_last(), "tconst")
    return typed.withColumn("rank", F.row_number().over(w).cast("bigint")).select(*LIST_OUTPUT)


def cleaning_audit(raw: DataFrame, lists: DataFrame) -> DataFrame:
    """Per raw crawl: rows before and after cleaning, rows dropped, nulls left per column."""
    before = raw.groupBy("crawl_id").agg(F.count("*").alias("rows_before"))
    nulls = []
    for c in LIST_COLUMNS:
        nulls += [F.lit(c), F.count_if(F.col(c).isNull()).cast("bigint")]
    after = lists.groupBy("crawl_id").agg(F.count("*").alias("rows_after"), F.create_map(*nulls).alias("null_counts_after"))
    empty_map = F.create_map(*sum([[F.lit(c), F.lit(0).cast("bigint")] for c in LIST_COLUMNS], []))
    j = before.where(F.col("crawl_id").isNotNull()).join(after, "crawl_id", "left")
    return j.select(
        "crawl_id",
        F.col("rows_before").cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        (F.col("rows_before") - F.coalesce("rows_after", F.lit(0))).cast("bigint").alias("rows_dropped"),
        F.coalesce("null_counts_after", empty_map).alias("null_counts_after"),
    )


def prepare_top_list(lists: DataFrame) -> DataFrame:
    """The stand-alone input without a catalogue: ``year`` becomes ``startYear``
    and a decade is added."""
    return lists.withColumnRenamed("year", "startYear").withColumn("decade", decade_of("startYear")).select(
        *ENRICHED_COLUMNS
    )


def best_title_per_id(titles: DataFrame) -> DataFrame:
    """One titles row per id: most votes, then highest rating, then smallest
    primary title, then the smallest remaining columns, nulls last throughout."""
    order = (
        _nulls_last(-F.col("numVotes"))
        + _nulls_last(-F.col("averageRating"))
        + _nulls_last(F.col("primaryTitle"))
    )
    for c in ("titleType", "originalTitle", "isAdult", "startYear", "endYear", "runtimeMinutes", "genres"):
        order += _nulls_last(F.col(c))
    payload = [F.col(c).alias(f"cat_{c}") for c in (
        "primaryTitle", "titleType", "startYear", "runtimeMinutes", "genres", "averageRating", "numVotes")]
    keyed = [f.alias(f"_o{i}") for i, f in enumerate(order)] + payload
    best = titles.groupBy("tconst").agg(F.min(F.struct(*keyed)).alias("_b"))
    return best.select("tconst", *[F.col(f"_b.cat_{c}").alias(f"cat_{c}") for c in (
        "primaryTitle", "titleType", "startYear", "runtimeMinutes", "genres", "averageRating", "numVotes")])


def enrich_top_list(lists: DataFrame, titles: DataFrame) -> DataFrame:
    """Left-join each list row to one catalogue row per id, with fixed precedence.

    Titles are first reduced to the ids that occur in some list (a semi-join,
    which adaptive execution broadcasts when the id set is small), so the
    per-id choice never runs over the whole catalogue.  The list wins for
    title (when non-empty), rating and votes; the catalogue wins for year,
    type, runtime and genres.
    """
    ids = lists.select("tconst").distinct()
    cat = best_title_per_id(titles.join(ids, "tconst", "left_semi"))
    j = lists.join(cat, "tconst", "left")
    out = j.select(
        "crawl_id",
        "rank",
        "tconst",
        F.coalesce(F.nullif(F.col("title"), F.lit("")), F.col("cat_primaryTitle"), F.lit("")).alias("title"),
        F.coalesce("cat_titleType", "titleType").alias("titleType"),
        F.coalesce("cat_startYear", "year").alias("startYear"),
        F.coalesce("cat_runtimeMinutes", "runtimeMinutes").alias("runtimeMinutes"),
        F.coalesce("cat_genres", "genres").alias("genres"),
        F.coalesce("averageRating", "cat_averageRating").alias("averageRating"),
        F.coalesce("numVotes", "cat_numVotes").alias("numVotes"),
        "title_url",
    )
    return out.withColumn("decade", decade_of("startYear"))


# ---------------------------------------------------------------------------
# Per-crawl summaries over enriched rows
# ---------------------------------------------------------------------------

def _crawl_bins(crawls: DataFrame, spec: BinSpec, label_name: str) -> DataFrame:
    """Every (crawl, bin) pair, generated per crawl row (no join)."""
    return crawls.select("crawl_id", F.posexplode(spec.all_labels()).alias("bin_pos", label_name))


def top_votes_bins(enriched: DataFrame, spec: BinSpec = TOP_VOTES_BINS) -> DataFrame:
    """Per crawl and vote bin: distinct titles, mean and median rating, mean votes.

    All six bins appear for every crawl, empty ones with 0 and nulls.
    """
    rows = enriched.where(F.col("numVotes").isNotNull() & F.col("averageRating").isNotNull()).withColumn(
        "votes_bin", spec.label("numVotes")
    ).where(F.col("votes_bin").isNotNull())
    stats = rows.groupBy("crawl_id", "votes_bin").agg(
        F.count_distinct("tconst").alias("title_count"),
        F.avg("averageRating").alias("mean_rating"),
        F.median("averageRating").alias("median_rating"),
        F.avg("numVotes").alias("mean_votes"),
    )
    grid = _crawl_bins(enriched.select("crawl_id").distinct(), spec, "votes_bin")
    out = grid.join(stats, ["crawl_id", "votes_bin"], "left")
    return out.select(
        "crawl_id", "votes_bin",
        F.coalesce("title_count", F.lit(0)).cast("bigint").alias("title_count"),
        "mean_rating", "median_rating", "mean_votes", "bin_pos",
    ).orderBy("crawl_id", "bin_pos").drop("bin_pos")


def top_decade_rating(enriched: DataFrame) -> DataFrame:
    rows = enriched.where(F.col("decade").isNotNull() & F.col("averageRating").isNotNull())
    return rows.groupBy("crawl_id", "decade").agg(
        F.count_distinct("tconst").cast("bigint").alias("title_count"),
        F.avg("averageRating").alias("mean_rating"),
        F.avg("numVotes").alias("mean_votes"),
    ).orderBy("crawl_id", "decade")


def top_runtime_bins(enriched: DataFrame, spec: BinSpec = TOP_RUNTIME_BINS) -> DataFrame:
    """Per crawl with any rated row with a runtime: all seven bins (open top)."""
    rows = enriched.where(F.col("runtimeMinutes").isNotNull() & F.col("averageRating").isNotNull())
    stats = rows.withColumn("runtime_bin", spec.label("runtimeMinutes")).where(
        F.col("runtime_bin").isNotNull()
    ).groupBy("crawl_id", "runtime_bin").agg(
        F.count_distinct("tconst").alias("title_count"),
        F.avg("averageRating").alias("mean_rating"),
        F.avg("numVotes").alias("mean_votes"),
    )
    grid = _crawl_bins(rows.select("crawl_id").distinct(), spec, "runtime_bin")
    out = grid.join(stats, ["crawl_id", "runtime_bin"], "left")
    return out.select(
        "crawl_id", "runtime_bin",
        F.coalesce("title_count", F.lit(0)).cast("bigint").alias("title_count"),
        "mean_rating", "mean_votes", "bin_pos",
    ).orderBy("crawl_id", "bin_pos").drop("bin_pos")


def top_genre_rows(enriched: DataFrame) -> DataFrame:
    """One row per known genre token of a list row (null genres read as
    ``Unknown``, which is then dropped together with empty tokens)."""
    return enriched.select("*", F.explode(known_genre_tokens("genres")).alias("genre"))


def top_genre_structure(enriched: DataFrame) -> DataFrame:
    """Per crawl and genre: distinct titles, and means over token rows (a title
    repeating a token weighs twice in the means but counts once)."""
    return top_genre_rows(enriched).groupBy("crawl_id", "genre").agg(
        F.count_distinct("tconst").cast("bigint").alias("title_count"),
        F.avg("averageRating").alias("mean_rating"),
        F.avg("numVotes").alias("mean_votes"),
    ).orderBy("crawl_id", F.col("title_count").desc(), "genre")


def winner_thresholds(enriched: DataFrame) -> DataFrame:
    """Exact 0.75 quantiles (linear interpolation) of rating and votes per crawl."""
    return enriched.groupBy("crawl_id").agg(
        F.percentile("averageRating", 0.75).alias("rating_p75"),
        F.percentile(F.col("numVotes").cast("double"), 0.75).alias("votes_p75"),
    )


def approx_winner_thresholds(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Opt-in approximate quantiles for very long lists: a mergeable
    Greenwald-Khanna summary per crawl instead of all values.  Core winners
    flagged with these may differ, so it never replaces the exact form."""
    return enriched.groupBy("crawl_id").agg(
        F.count("averageRating").cast("bigint").alias("n_rating"),
        F.count("numVotes").cast("bigint").alias("n_votes"),
        F.percentile_approx("averageRating", 0.75, accuracy).alias("rating_p75_est"),
        F.percentile_approx(F.col("numVotes").cast("double"), 0.75, accuracy).alias("votes_p75_est"),
    )


def flag_core_winners(enriched: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Core winner: rating and votes both at or above the crawl's 75th percentiles."""
    th = thresholds if thresholds is not None else winner_thresholds(enriched)
    j = enriched.join(th, "crawl_id", "left")
    cond = (stable("averageRating") >= stable("rating_p75")) & (F.col("numVotes") >= F.col("votes_p75"))
    return j.withColumn("core_winner", F.coalesce(cond, F.lit(False))).drop("rating_p75", "votes_p75")


def core_winner_profile(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("crawl_id", "core_winner").agg(
        F.count_distinct("tconst").cast("bigint").alias("title_count"),
        F.avg("averageRating").alias("mean_rating"),
        F.avg("numVotes").alias("mean_votes"),
        F.avg("runtimeMinutes").alias("mean_runtime"),
        F.avg("startYear").alias("mean_year"),
    ).select(
        "crawl_id", "core_winner",
        F.when(F.col("core_winner"), F.lit("core_winners")).otherwise(F.lit("others")).alias("group"),
        "title_count", "mean_rating", "mean_votes", "mean_runtime", "mean_year",
    ).orderBy("crawl_id", F.col("core_winner").desc())


def core_profile_long(profile: DataFrame) -> DataFrame:
    """The profile unpivoted to (crawl, group, metric, value); the runtime
    metric is kept for a crawl only when some group has a mean runtime."""
    w = Window.partitionBy("crawl_id")
    has_runtime = F.max(F.col("mean_runtime").isNotNull().cast("int")).over(w) > 0
    p = profile.withColumn("_rt", has_runtime)
    entries = F.array(
        F.struct(F.lit("averageRating").alias("metric"), F.col("mean_rating").alias("value"), F.lit(True).alias("keep")),
        F.struct(F.lit("numVotes").alias("metric"), F.col("mean_votes").alias("value"), F.lit(True).alias("keep")),
        F.struct(F.lit("runtimeMinutes").alias("metric"), F.col("mean_runtime").alias("value"), F.col("_rt").alias("keep")),
    )
    return p.select("crawl_id", "group", F.inline(F.filter(entries, lambda e: e["keep"]))).drop("keep")


def top_decade_hotspots(enriched: DataFrame) -> DataFrame:
    """Per crawl and decade, the genre with most distinct titles; ties to the
    higher mean rating (nulls last), then the genre first in code-point order."""
    cells = top_genre_rows(enriched.where(F.col("decade").isNotNull())).groupBy("crawl_id", "decade", "genre").agg(
        F.count_distinct("tconst").alias("n"), F.avg("averageRating").alias("m")
    )
    w = Window.partitionBy("crawl_id", "decade").orderBy(
        F.col("n").desc(), stable("m").desc_nulls_last(), "genre"
    )
    top = cells.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return top.select(
        "crawl_id", "decade",
        F.col("genre").alias("top_genre_by_count"),
        F.col("n").cast("bigint").alias("top_genre_count"),
        F.col("m").alias("top_genre_mean_rating"),
    ).orderBy("crawl_id", "decade")


def catalogue_genre_titles(titles: DataFrame) -> DataFrame:
    """Distinct catalogue titles per known genre token, rated or not.

    Only (tconst, genres) is read, so the cleaned catalogue lines serve as
    well as the titles table and spare the ratings join.
    """
    rows = titles.select("tconst", F.explode(known_genre_tokens("genres")).alias("genre"))
    return rows.groupBy("genre").agg(F.count_distinct("tconst").alias("full_count"))


def genre_penetration(enriched: DataFrame, titles: DataFrame) -> DataFrame:
    """Per crawl and list genre: list titles over catalogue titles of the genre,
    and the genre's share of the list."""
    top = top_genre_rows(enriched).groupBy("crawl_id", "genre").agg(
        F.count_distinct("tconst").alias("top1000_count")
    )
    sizes = enriched.groupBy("crawl_id").agg(F.count_distinct("tconst").alias("_list_size"))
    full = catalogue_genre_titles(titles)
    j = top.join(full, "genre", "left").join(sizes, "crawl_id", "left")
    return j.select(
        "crawl_id", "genre",
        F.col("top1000_count").cast("bigint").alias("top1000_count"),
        F.col("full_count").cast("bigint").alias("full_count"),
        F.when(F.col("full_count") > 0, F.col("top1000_count") / F.col("full_count")).alias("penetration_ratio"),
        (F.col("top1000_count") / F.greatest(F.lit(1), F.col("_list_size"))).alias("top1000_share"),
    ).orderBy("crawl_id", stable("penetration_ratio").desc_nulls_last(), "genre")


def _top_k_per_crawl(df: DataFrame, k: int, *order: Column) -> DataFrame:
    w = Window.partitionBy("crawl_id").orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)


def top_genres_by_count(structure: DataFrame, k: int = 15) -> DataFrame:
    return _top_k_per_crawl(structure, k, F.col("title_count").desc(), "genre").orderBy("crawl_id", "_r").drop("_r")


def top_genres_by_penetration(penetration: DataFrame, k: int = 15) -> DataFrame:
    return _top_k_per_crawl(penetration, k, stable("penetration_ratio").desc_nulls_last(), "genre").orderBy(
        "crawl_id", "_r"
    ).drop("_r")


def top_genre_trends(enriched: DataFrame, k: int = 6) -> DataFrame:
    """Zero-filled decade series for each crawl's six genres with most titles.

    The grid is (crawl's decades) x (crawl's kept genres), an equi-join on
    crawl_id bounded by six rows per decade.
    """
    cells = top_genre_rows(enriched.where(F.col("decade").isNotNull())).groupBy("crawl_id", "decade", "genre").agg(
        F.count_distinct("tconst").alias("title_count")
    )
    totals = cells.groupBy("crawl_id", "genre").agg(F.sum("title_count").alias("_total"))
    kept = _top_k_per_crawl(totals, k, F.col("_total").desc(), "genre").select("crawl_id", "genre")
    decades = cells.select("crawl_id", "decade").distinct()
    grid = decades.join(kept, "crawl_id")
    return grid.join(cells, ["crawl_id", "decade", "genre"], "left").select(
        "crawl_id", "decade", "genre", F.coalesce("title_count", F.lit(0)).cast("bigint").alias("title_count")
    ).orderBy("crawl_id", "decade", "genre")


def decade_genre_pivot(enriched: DataFrame, genres: list[str] | None = None) -> DataFrame:
    """Per crawl, decades by genre: distinct titles per cell, zero-filled, one
    column per genre.  Pass ``genres`` when known to skip the pass that finds
    the column values."""
    rows = top_genre_rows(enriched.where(F.col("decade").isNotNull()))
    p = rows.groupBy("crawl_id", "decade").pivot("genre", genres).agg(F.count_distinct("tconst"))
    # Column names ignore case, so a genre that differs from an earlier one
    # only by case gets a number: Drama, drama (2).
    names, seen = [], {}
    for name in p.columns:
        seen[name.lower()] = n = seen.get(name.lower(), 0) + 1
        names.append(name if n == 1 else f"{name} ({n})")
    slots = [f"_c{i}" for i in range(len(names))]
    filled = p.toDF(*slots).select(
        "_c0", "_c1", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in slots[2:]]
    )
    return filled.orderBy("_c0", "_c1").toDF(*names)


RECOMMENDATION_REASONS = {
    "target_genres_by_penetration": "These genres reach the largest share of their catalogue titles in the top list.",
    "preferred_runtime_bin": "Among runtime bins with enough top-list titles, this one has the best mean rating.",
    "high_consensus_vote_threshold": "Three quarters of top-list titles have fewer votes than this count.",
}


def strategy_recommendations(
    enriched: DataFrame,
    penetration: DataFrame | None,
    runtime_bins: DataFrame,
    thresholds: DataFrame,
    min_bin_titles: int = PREFERRED_BIN_SUPPORT,
) -> DataFrame:
    """Up to three text findings per crawl, from this run's frames only."""
    legs = []
    if penetration is not None:
        top3 = _top_k_per_crawl(penetration, 3, stable("penetration_ratio").desc_nulls_last(), "genre")
        g = top3.groupBy("crawl_id").agg(F.array_sort(F.collect_list(F.struct("_r", "genre"))).alias("_g"))
        legs.append(g.select(
            "crawl_id",
            F.lit("target_genres_by_penetration").alias("recommendation_key"),
            F.array_join(F.transform("_g", lambda x: x["genre"]), ", ").alias("value"),
        ))
    qualified = runtime_bins.where(F.col("title_count") >= min_bin_titles).withColumn(
        "_pos", TOP_RUNTIME_BINS.ordinal("runtime_bin")
    )
    best_bin = _top_k_per_crawl(qualified, 1, stable("mean_rating").desc_nulls_last(), "_pos")
    legs.append(best_bin.select(
        "crawl_id", F.lit("preferred_runtime_bin").alias("recommendation_key"), F.col("runtime_bin").alias("value")
    ))
    crawls = enriched.select("crawl_id").distinct().join(thresholds, "crawl_id", "left")
    legs.append(crawls.select(
        "crawl_id",
        F.lit("high_consensus_vote_threshold").alias("recommendation_key"),
        F.coalesce(F.col("votes_p75").cast("bigint").cast("string"), F.lit("N/A")).alias("value"),
    ))
    out = reduce(DataFrame.unionByName, legs)
    reason = None
    for key, text in RECOMMENDATION_REASONS.items():
        cond = F.col("recommendation_key") == key
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    return out.withColumn("reason", reason).orderBy("crawl_id", "recommendation_key")


def analysis_audit(lists: DataFrame, enriched: DataFrame, thresholds: DataFrame, left_out: tuple[str, ...] = ()) -> DataFrame:
    """Per crawl: rows in and out, the rounded thresholds and the analyses
    skipped for lack of data, all from one aggregate over the enriched rows.
    ``left_out`` names analyses that the whole run has to skip."""
    has = enriched.groupBy("crawl_id").agg(
        F.count("*").alias("rows_enriched"),
        F.count_if(F.col("decade").isNotNull() & F.col("averageRating").isNotNull()).alias("_dec"),
        F.count_if(F.col("runtimeMinutes").isNotNull()).alias("_rt"),
        F.count_if(F.col("runtimeMinutes").isNotNull() & F.col("averageRating").isNotNull()).alias("_rtb"),
        F.count_if(F.size(known_genre_tokens("genres")) > 0).alias("_gen"),
    )
    rows_in = lists.groupBy("crawl_id").agg(F.count("*").alias("rows_in"))
    j = rows_in.join(has, "crawl_id", "left").join(thresholds, "crawl_id", "left")
    skipped = F.array_compact(F.array(
        F.when(F.coalesce("_dec", F.lit(0)) == 0, F.lit("decade_rating")),
        F.when(F.coalesce("_rt", F.lit(0)) == 0, F.lit("core_runtime_panel")),
        F.when(F.coalesce("_rtb", F.lit(0)) == 0, F.lit("runtime_bin_analysis")),
        F.when(F.coalesce("_gen", F.lit(0)) == 0, F.lit("genre_structure")),
        *map(F.lit, left_out),
    ))
    return j.select(
        "crawl_id",
        F.col("rows_in").cast("bigint").alias("rows_in"),
        F.coalesce("rows_enriched", F.lit(0)).cast("bigint").alias("rows_enriched"),
        F.round("rating_p75", 4).alias("rating_p75"),
        F.col("votes_p75").cast("bigint").alias("votes_p75"),
        skipped.alias("skipped"),
    )


def cross_stage_genre_bias(structure: DataFrame, titles: DataFrame) -> DataFrame:
    """List genre counts over the market's rated token-row counts per genre.

    The market side counts token rows of rated titles (a missing genre gives
    0 and a null ratio), unlike genre_penetration's distinct catalogue titles.
    """
    rated = titles.where(F.col("averageRating").isNotNull() & F.col("genres").isNotNull())
    market = rated.select(F.explode(genre_tokens("genres")).alias("genre")).groupBy("genre").agg(
        F.count("*").alias("_full")
    )
    j = structure.join(market, "genre", "left")
    full = F.coalesce("_full", F.lit(0)).cast("bigint")
    return j.select(
        "crawl_id", "genre",
        F.col("title_count").cast("bigint").alias("top1000_count"),
        full.alias("full_count"),
        F.when(full > 0, F.col("title_count").cast("double") / full).alias("top1000_to_full_ratio"),
    ).orderBy("crawl_id", stable("top1000_to_full_ratio").desc_nulls_last(), "genre")
