"""Top-list queries over the crawled ranked lists.

Each query reads ``ranked_lists`` (and the dumps where it needs the
catalogue), cleans the lists, enriches them and summarizes per crawl.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.operators import catalogue as cat
from screenstat.operators import history as hist
from screenstat.operators import models
from screenstat.operators import toplist as tl
from screenstat.plans.market import titles_from
from screenstat.plans.pages import raw_ranked_lists, run_pages_to_ranked_list
from screenstat.session import checkpointed, output_root
from screenstat.sources import sinks
from screenstat.sources.tables import read_basics, read_crawls, read_feed, read_lists


def lists_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.clean_ranked_list(read_lists(spark, data_dir))


def catalogue_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalogue lines: the (tconst, genres) pairs of titles without
    the ratings join, which adds no pair and drops none."""
    return cat.clean_basics(read_basics(spark, data_dir))


def enriched_from(spark: SparkSession, data_dir: str, shared: bool = False) -> DataFrame:
    """Enriched lists; ``shared`` checkpoints them for queries whose branches
    all read them, so the catalogue behind them is scanned once."""
    enriched = tl.enrich_top_list(lists_from(spark, data_dir), titles_from(spark, data_dir))
    return checkpointed(enriched) if shared else enriched


def clean_ranked_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return lists_from(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_lists(spark, data_dir)
    return tl.cleaning_audit(raw, tl.clean_ranked_list(raw))


def prepare_top_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.prepare_top_list(lists_from(spark, data_dir))


def enrich_top_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_from(spark, data_dir)


def top_votes_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.top_votes_bins(enriched_from(spark, data_dir, shared=True))


def top_decade_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.top_decade_rating(enriched_from(spark, data_dir))


def top_runtime_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.top_runtime_bins(enriched_from(spark, data_dir, shared=True))


def top_genre_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.top_genre_structure(enriched_from(spark, data_dir))


def winner_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.winner_thresholds(enriched_from(spark, data_dir))


def approx_winner_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.approx_winner_thresholds(enriched_from(spark, data_dir))


def flag_core_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.flag_core_winners(enriched_from(spark, data_dir, shared=True))


def core_winner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.core_winner_profile(tl.flag_core_winners(enriched_from(spark, data_dir, shared=True)))


def core_profile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.core_profile_long(core_winner_profile(spark, data_dir))


def top_decade_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.top_decade_hotspots(enriched_from(spark, data_dir))


def genre_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.genre_penetration(enriched_from(spark, data_dir, shared=True), catalogue_from(spark, data_dir))


def strategy_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_from(spark, data_dir, shared=True)
    return tl.strategy_recommendations(
        enriched,
        tl.genre_penetration(enriched, catalogue_from(spark, data_dir)),
        tl.top_runtime_bins(enriched),
        tl.winner_thresholds(enriched),
    )


def analysis_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = checkpointed(lists_from(spark, data_dir))
    enriched = checkpointed(tl.enrich_top_list(lists, titles_from(spark, data_dir)))
    return tl.analysis_audit(lists, enriched, tl.winner_thresholds(enriched))


def top_genres_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.top_genres_by_count(top_genre_structure(spark, data_dir))


def top_genres_by_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.top_genres_by_penetration(genre_penetration(spark, data_dir))


def top_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.top_genre_trends(enriched_from(spark, data_dir))


def decade_genre_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.decade_genre_pivot(enriched_from(spark, data_dir))


def cross_stage_genre_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.cross_stage_genre_bias(top_genre_structure(spark, data_dir), titles_from(spark, data_dir))


def list_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.list_appearances(lists_from(spark, data_dir), read_crawls(spark, data_dir))


def crawl_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.crawl_rank_changes(lists_from(spark, data_dir), read_crawls(spark, data_dir))


def every_list_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned list of every crawl: as stored, or else made from its saved pages."""
    stored = read_lists(spark, data_dir)
    paged = raw_ranked_lists(spark, data_dir).join(stored.select("crawl_id").distinct(), "crawl_id", "left_anti")
    return tl.clean_ranked_list(stored.unionByName(paged.select("crawl_id", *[F.col(c).cast("string") for c in stored.columns if c != "crawl_id"])))


def crawl_settings_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the top ten of each crawl setting changes from crawl to crawl."""
    return hist.crawl_settings_stability(checkpointed(every_list_from(spark, data_dir)), read_crawls(spark, data_dir))


def top_lists_as_of_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list title with what the rating feed showed at the time of its crawl."""
    return hist.lists_as_of_crawl(every_list_from(spark, data_dir), read_crawls(spark, data_dir), read_feed(spark, data_dir))


# -- job ---------------------------------------------------------------------

def top_list_frames(lists: DataFrame, enriched: DataFrame, titles: DataFrame | None) -> dict[str, DataFrame]:
    """The ten per-crawl summaries of one run, all from this run's frames.

    Without a catalogue (``titles`` None) genre penetration cannot be
    computed and is left out, as is its strategy finding.
    """
    thresholds = tl.winner_thresholds(enriched)
    flagged = tl.flag_core_winners(enriched, thresholds)
    profile = tl.core_winner_profile(flagged)
    runtime = tl.top_runtime_bins(enriched)
    penetration = tl.genre_penetration(enriched, titles) if titles is not None else None
    frames = {
        "top_votes_bins": tl.top_votes_bins(enriched),
        "top_decade_rating": tl.top_decade_rating(enriched),
        "top_runtime_bins": runtime,
        "top_genre_structure": tl.top_genre_structure(enriched),
        "core_winner_profile": profile,
        "core_profile_long": tl.core_profile_long(profile),
        "top_decade_hotspots": tl.top_decade_hotspots(enriched),
        "strategy_recommendations": tl.strategy_recommendations(enriched, penetration, runtime, thresholds),
        "analysis_audit": tl.analysis_audit(lists, enriched, thresholds, () if titles is not None else ("genre_penetration",)),
    }
    if penetration is not None:
        frames["genre_penetration"] = penetration
    return frames


def run_top_list_analysis(
    spark: SparkSession, data_dir: str, out_dir: str, force: bool = False, titles_path: str | None = None
) -> DataFrame:
    """Stage 2 job: saved pages to raw lists, cleaned, enriched from titles,
    and the ten per-crawl summaries.

    Writes raw, cleaned and enriched lists and each summary under
    ``out_dir/top_list``; a summary without rows is still written, as an empty
    table with its schema, and the analysis audit is also written as JSON.
    Returns the enriched rows as stored.
    """
    base = sinks.output_path(out_dir, "top_list")
    raw = run_pages_to_ranked_list(spark, data_dir, out_dir, force=force)
    lists = spark.read.parquet(sinks.write_parquet(tl.clean_ranked_list(raw), sinks.output_path(base, "lists"), force=force))
    sinks.write_json(tl.cleaning_audit(raw, lists), sinks.output_path(base, "cleaning_summary"), force=True)
    titles = spark.read.parquet(titles_path) if titles_path else titles_from(spark, data_dir)
    enriched = spark.read.parquet(sinks.write_parquet(tl.enrich_top_list(lists, titles), sinks.output_path(base, "enriched"), force=force))
    written = {name: sinks.write_parquet(frame, sinks.output_path(base, name), force=force) for name, frame in top_list_frames(lists, enriched, titles).items()}
    audit = spark.read.parquet(written["analysis_audit"])
    sinks.write_json(audit, sinks.output_path(base, "analysis_audit_json"), force=True)
    return enriched


def run_standalone_analysis(spark: SparkSession, data_dir: str, out_dir: str, force: bool = False) -> DataFrame:
    """The top-list job without a catalogue, over the lists of all crawls.

    Writes the prepared lists and the summaries that need nothing else under
    ``out_dir/standalone``; the audit names genre penetration as skipped.
    Returns the core-winner profile as stored.
    """
    base = sinks.output_path(out_dir, "standalone")
    lists = spark.read.parquet(sinks.write_parquet(every_list_from(spark, data_dir), sinks.output_path(base, "lists"), force=force))
    prepared = spark.read.parquet(sinks.write_parquet(tl.prepare_top_list(lists), sinks.output_path(base, "prepared"), force=force))
    written = {name: sinks.write_parquet(frame, sinks.output_path(base, name), force=force) for name, frame in top_list_frames(lists, prepared, None).items()}
    return spark.read.parquet(written["core_winner_profile"])


def standalone_top_list_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How core winners differ from the other titles of each crawl, by what the crawls say alone."""
    return run_standalone_analysis(spark, data_dir, output_root(spark, data_dir), force=True)


def top_list_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_top_list_analysis(spark, data_dir, output_root(spark, data_dir), force=True)


def core_winner_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue traits that predict core-winner status, applied to every title.

    A logistic regression is trained on the titles of all cleaned lists (label:
    core winner in some crawl) and scores every catalogue title.
    """
    titles = titles_from(spark, data_dir)
    flagged = tl.flag_core_winners(tl.enrich_top_list(lists_from(spark, data_dir), titles))
    return models.core_winner_classifier(titles, flagged)
