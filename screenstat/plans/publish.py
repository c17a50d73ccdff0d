"""Publishing facts and marts, running the SQL reports, and the refresh job.

The two fact tables and nine marts of a run are published together: readers
see all of them or those of the run before.  Save modes are ``replace``,
``append`` and ``fail`` (error if present).  Key uniqueness is checked before
anything is written, over old and new rows when appending.  Reports run in
Spark SQL over the tables of one commit, registered under their names in a
session of their own, so runs side by side don't read each other's marts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from screenstat.operators import quality
from screenstat.plans import reports as rep
from screenstat.plans.market import run_market_analysis, titles_from
from screenstat.plans.toplist import lists_from, run_top_list_analysis
from screenstat.session import output_root
from screenstat.sources import sinks
from screenstat.sources.published import PublishedTables

# Published tables and the key that must stay unique in each.
TABLE_KEYS = {
    "stage1_titles": ["tconst"],
    "mart_stage1_genre_rating": ["genre"],
    "mart_stage1_decade_rating": ["decade"],
    "mart_stage1_runtime_bins": ["runtime_bin"],
    "mart_stage1_votes_bins": ["votes_bin"],
    "stage2_top1000": ["crawl_id", "rank"],
    "mart_stage2_genre_structure": ["crawl_id", "genre"],
    "mart_stage2_votes_bins": ["crawl_id", "votes_bin"],
    "mart_stage2_core_profile": ["crawl_id", "core_winner"],
    "mart_stage2_decade_genre_hotspots": ["crawl_id", "decade"],
    "mart_stage2_strategy": ["crawl_id", "recommendation_key"],
}

STAGE1_MARTS = {
    "mart_stage1_genre_rating": "genre_summary",
    "mart_stage1_decade_rating": "decade_summary",
    "mart_stage1_runtime_bins": "runtime_bin_summary",
    "mart_stage1_votes_bins": "votes_bin_summary",
}
STAGE2_MARTS = {
    "mart_stage2_genre_structure": "top_genre_structure",
    "mart_stage2_votes_bins": "top_votes_bins",
    "mart_stage2_core_profile": "core_winner_profile",
    "mart_stage2_decade_genre_hotspots": "top_decade_hotspots",
    "mart_stage2_strategy": "strategy_recommendations",
}

_COUNTS = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])


class PublishBlocked(RuntimeError):
    """Raised when a published key would not be unique."""


def check_keys(spark: SparkSession, publish_root: str, tables: dict[str, DataFrame], mode: str) -> DataFrame:
    """Key violations of the tables about to be published.

    When appending, published rows count too, but only those that share a key
    with a new row leave the scan of the key columns.
    """
    published = PublishedTables(spark, publish_root)
    present = published.folders() if mode == "append" else {}
    legs = [spark.createDataFrame([], "table_name string, key_value string, n bigint")]
    for name, df in tables.items():
        keys = TABLE_KEYS.get(name)
        if not keys:
            continue
        rows = df.select(*keys)
        if name in present:
            rows = rows.unionAll(published.read(name).select(*keys).join(rows.distinct(), keys, "left_semi"))
        legs.append(quality.key_violations(rows, name, keys))
    return reduce(DataFrame.unionAll, legs)


def publish_tables(spark: SparkSession, publish_root: str, tables: dict[str, DataFrame], mode: str = "replace") -> DataFrame:
    """Publish the tables together under their names; stop before writing
    anything when a key would be duplicated.  Returns (table_name, rows
    written)."""
    bad = check_keys(spark, publish_root, tables, mode).limit(20).collect()
    if bad:
        raise PublishBlocked(f"duplicate keys, nothing published: {[tuple(r) for r in bad]}")
    return spark.createDataFrame(list(PublishedTables(spark, publish_root).publish(tables, mode).items()), _COUNTS)


def run_reports(spark: SparkSession, publish_root: str, out_dir: str, suite: str = "all") -> DataFrame:
    """Run a report suite over the published marts and write one CSV per report.

    Every mart the suite needs is checked first; if any is missing nothing is
    written and all missing names are reported.  A manifest of reports and
    row counts is written with the CSVs.  Returns (report, rows).
    """
    folders = PublishedTables(spark, publish_root).folders()
    missing = [name for name in rep.required_marts(suite) if name not in folders]
    if missing:
        raise FileNotFoundError(f"missing marts for suite {suite!r}: {missing}")
    session = spark.newSession()
    for name in rep.required_marts(suite):
        session.read.parquet(*folders[name]).createOrReplaceTempView(name)
    counts = []
    for name in rep.selected_reports(suite):
        path = sinks.write_csv(session.sql(rep.report_sql(name)), sinks.output_path(out_dir, "reports", name), force=True, single_file=True)
        counts.append((name, spark.read.option("header", True).csv(path).count()))
    manifest = spark.createDataFrame(counts, "report string, rows bigint")
    sinks.write_json(manifest, sinks.output_path(out_dir, "reports", "_manifest"), force=True)
    return manifest


def refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    stage: str = "all",
    mode: str = "replace",
    skip_reports: bool = False,
    force: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Entry job: run the market and/or top-list jobs, publish facts and marts,
    then export the reports.  Stops at the first failing stage.

    ``stage1_titles`` is published with one row per title id (the row with
    most votes, then highest rating, as used for enrichment) so that its key
    is unique.  The rows left out go to ``titles_left_out`` and their number
    to ``refresh_summary``.  With ``database`` other sessions can read the
    published tables by name, in a catalog database of that name and the
    commit's number.
    """
    if stage not in ("all", "stage1", "stage2"):
        raise ValueError("stage must be all, stage1 or stage2")
    tables: dict[str, DataFrame] = {}
    titles_path = None
    if stage in ("all", "stage1"):
        run_market_analysis(spark, data_dir, out_dir, force=force)
        titles_path = sinks.finished_at(spark, sinks.output_path(out_dir, "titles"))
        titles = spark.read.parquet(titles_path)
        tables["stage1_titles"] = published_titles(titles)
        left_out = sinks.output_path(out_dir, "titles_left_out")
        sinks.write_parquet(titles.exceptAll(tables["stage1_titles"].select(titles.columns)), left_out, force=True)
        sinks.write_document(spark, {"titles_left_out": spark.read.parquet(left_out).count()}, sinks.output_path(out_dir, "refresh_summary"))
        for mart, name in STAGE1_MARTS.items():
            tables[mart] = spark.read.parquet(sinks.finished_at(spark, sinks.output_path(out_dir, "market", name)))
    if stage in ("all", "stage2"):
        titles_path = titles_path or sinks.finished_at(spark, sinks.output_path(out_dir, "titles"))
        run_top_list_analysis(spark, data_dir, out_dir, force=force, titles_path=titles_path)
        base = sinks.output_path(out_dir, "top_list")
        tables["stage2_top1000"] = spark.read.parquet(sinks.finished_at(spark, sinks.output_path(base, "lists")))
        for mart, name in STAGE2_MARTS.items():
            tables[mart] = spark.read.parquet(sinks.finished_at(spark, sinks.output_path(base, name)))
    publish_root = sinks.output_path(out_dir, "published")
    counts = publish_tables(spark, publish_root, tables, mode)
    if database:
        PublishedTables(spark, publish_root).register(database)
    if not skip_reports:
        run_reports(spark, publish_root, out_dir, stage)
    return counts


def published_titles(titles: DataFrame) -> DataFrame:
    """One titles row per id: most votes, then highest rating, then the
    smallest remaining values, nulls last (the rule used for enrichment)."""
    cols = [c for c in titles.columns if c != "tconst"]
    order = [F.col("numVotes").isNull(), -F.col("numVotes"), F.col("averageRating").isNull(), -F.col("averageRating")]
    for c in ("primaryTitle", "titleType", "originalTitle", "isAdult", "startYear", "endYear", "runtimeMinutes", "genres"):
        order += [F.col(c).isNull(), F.col(c)]
    keyed = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c) for c in cols]
    one = titles.groupBy("tconst").agg(F.min(F.struct(*keyed)).alias("_r"))
    return one.select("tconst", *[F.col(f"_r.{c}").alias(c) for c in cols])


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_key_violations(titles_from(spark, data_dir), lists_from(spark, data_dir))


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all in replace mode over a fresh output folder; rows per table."""
    return refresh(spark, data_dir, output_root(spark, data_dir), stage="all", mode="replace", force=True)


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suite all over marts published anew from ``data_dir``."""
    out = output_root(spark, data_dir)
    refresh(spark, data_dir, out, stage="all", mode="replace", skip_reports=True, force=True)
    return run_reports(spark, sinks.output_path(out, "published"), out, "all")
