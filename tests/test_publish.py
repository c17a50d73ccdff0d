"""Publishing: save modes, the key check, missing marts and report suites."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from screenstat.plans import publish as pub
from screenstat.plans import reports as rep
from screenstat.sources.published import PublishedTables


@pytest.fixture(scope="module")
def refreshed(spark, sf0001, scratch):
    out = tempfile.mkdtemp(prefix="refresh-", dir=scratch)
    counts = {r.table_name: r.rows for r in pub.refresh(spark, sf0001, out, stage="all", mode="replace").collect()}
    return out, counts


def test_reports_written_with_manifest(spark, refreshed):
    out, _ = refreshed
    manifest = {r.report: r.rows for r in spark.read.json(os.path.join(out, "reports", "_manifest")).collect()}
    assert set(manifest) == set(rep.selected_reports("all"))
    for name, n in manifest.items():
        assert spark.read.option("header", True).csv(os.path.join(out, "reports", name)).count() == n


def test_strategy_value_stays_text(spark, refreshed):
    out, _ = refreshed
    mart = PublishedTables(spark, os.path.join(out, "published")).read("mart_stage2_strategy")
    assert dict(mart.dtypes)["value"] == "string"
    genres = mart.where(F.col("recommendation_key") == "target_genres_by_penetration").collect()
    assert all(r.value and not r.value.replace(".", "").isdigit() for r in genres)


def test_append_with_repeated_key_is_blocked(spark, refreshed):
    out, _ = refreshed
    root = os.path.join(out, "published")
    lists = PublishedTables(spark, root).read("stage2_top1000")
    before = lists.count()
    with pytest.raises(pub.PublishBlocked):
        pub.publish_tables(spark, root, {"stage2_top1000": lists.limit(3)}, mode="append")
    genres = PublishedTables(spark, root).read("mart_stage1_genre_rating")
    with pytest.raises(pub.PublishBlocked, match="mart_stage1_genre_rating"):
        pub.publish_tables(spark, root, {"stage2_top1000": lists.withColumn("crawl_id", F.lit(-1).cast("long")).limit(1), "mart_stage1_genre_rating": genres}, mode="append")
    assert PublishedTables(spark, root).read("stage2_top1000").count() == before
    assert PublishedTables(spark, root).read("mart_stage1_genre_rating").count() == genres.count()


def test_fail_mode_refuses_existing_table(spark, refreshed):
    out, _ = refreshed
    root = os.path.join(out, "published")
    mart = PublishedTables(spark, root).read("mart_stage1_genre_rating")
    with pytest.raises(Exception):
        pub.publish_tables(spark, root, {"mart_stage1_genre_rating": mart}, mode="fail")


def test_missing_marts_are_all_named(spark, scratch):
    empty = tempfile.mkdtemp(prefix="nomarts-", dir=scratch)
    with pytest.raises(FileNotFoundError) as err:
        pub.run_reports(spark, empty, empty, suite="stage2")
    for mart in rep.required_marts("stage2"):
        assert mart in str(err.value)
    assert not os.path.exists(os.path.join(empty, "reports"))


# Marts made up for the test, stored out of order, with ties and a genre that only one side has.
MARTS = {
    "mart_stage1_genre_rating": ("genre string, title_count bigint, mean_rating double, mean_votes double", [(f"g{i:02}", i, 5.0 + i % 6, 100.0 * i) for i in range(12)] + [("Drama", 40, 10.0, 7.0)]),
    "mart_stage1_decade_rating": ("decade int, title_count bigint, mean_rating double, mean_votes double", [(2000, 3, 6.5, 12.0), (1990, 4, 7.5, None), (2010, 1, 8.0, 3.0)]),
    "mart_stage1_runtime_bins": ("runtime_bin string, title_count bigint, mean_rating double, mean_votes double", [("241+", 1, 6.0, 1.0), ("91-120", 2, 7.0, 2.0), ("0-60", 0, None, None), ("121-150", 3, 5.0, 4.0)]),
    "mart_stage2_genre_structure": ("crawl_id bigint, genre string, title_count bigint, mean_rating double, mean_votes double", [(2, "Drama", 10, 8.0, 5.0), (1, "g03", 6, 8.5, 4.0), (1, "Drama", 20, 8.1, 3.0), (1, "new", 6, 9.0, 2.0)]),
    "mart_stage2_votes_bins": ("crawl_id bigint, votes_bin string, title_count bigint, mean_rating double, median_rating double, mean_votes double", [(1, "500K+", 2, 9.0, 9.1, 6e5), (1, "0-1K", 1, 8.0, 8.2, 9.0), (1, "10K-50K", 3, 8.5, 8.6, 2e4)]),
    "mart_stage2_core_profile": ("crawl_id bigint, core_winner boolean, `group` string, title_count bigint, mean_rating double, mean_votes double, mean_runtime double, mean_year double", [(2, False, "others", 1, 1.0, 2.0, 3.0, 4.0), (1, False, "others", 9, 8.0, 10.0, 90.0, 1990.0), (1, True, "core_winners", 3, 9.0, 99.0, 120.0, 2001.0)]),
    "mart_stage2_decade_genre_hotspots": ("crawl_id bigint, decade int, top_genre_by_count string, top_genre_count bigint, top_genre_mean_rating double", [(1, 2000, "Drama", 4, 8.5), (1, 1990, "Crime", 2, 8.0)]),
}
REPORTS = {
    "stage1_genre_top10": [("Drama", "40", "10.0", "7.0"), ("g11", "11", "10.0", "1100.0"), ("g05", "5", "10.0", "500.0"), ("g10", "10", "9.0", "1000.0"), ("g04", "4", "9.0", "400.0"), ("g09", "9", "8.0", "900.0"), ("g03", "3", "8.0", "300.0"), ("g08", "8", "7.0", "800.0"), ("g02", "2", "7.0", "200.0"), ("g07", "7", "6.0", "700.0")],
    "stage1_decade_trend": [("1990", "4", "7.5", None), ("2000", "3", "6.5", "12.0"), ("2010", "1", "8.0", "3.0")],
    "stage1_runtime_bins": [("0-60", "0", None, None), ("91-120", "2", "7.0", "2.0"), ("121-150", "3", "5.0", "4.0"), ("241+", "1", "6.0", "1.0")],
    "stage2_genre_structure": [("1", "Drama", "20", "8.1", "3.0"), ("1", "g03", "6", "8.5", "4.0"), ("1", "new", "6", "9.0", "2.0"), ("2", "Drama", "10", "8.0", "5.0")],
    "stage2_votes_bins": [("1", "0-1K", "1", "8.0", "8.2", "9.0"), ("1", "10K-50K", "3", "8.5", "8.6", "20000.0"), ("1", "500K+", "2", "9.0", "9.1", "600000.0")],
    "stage2_core_profile": [("1", "core_winners", "3", "9.0", "99.0", "120.0", "2001.0"), ("1", "others", "9", "8.0", "10.0", "90.0", "1990.0"), ("2", "others", "1", "1.0", "2.0", "3.0", "4.0")],
    "stage2_decade_genre_hotspots": [("1", "1990", "Crime", "2", "8.0"), ("1", "2000", "Drama", "4", "8.5")],
    "cross_stage_genre_bias": [("1", "g03", "6", "3", "2.0"), ("1", "Drama", "20", "40", "0.5"), ("1", "new", "6", "0", None), ("2", "Drama", "10", "40", "0.25")],
}


def test_report_values_and_order(spark, tmp_path):
    tables = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in MARTS.items()}
    pub.publish_tables(spark, str(tmp_path / "published"), tables)
    pub.run_reports(spark, str(tmp_path / "published"), str(tmp_path))
    for name, expected in REPORTS.items():
        assert [tuple(r) for r in spark.read.option("header", True).csv(str(tmp_path / "reports" / name)).collect()] == expected, name


def test_runs_side_by_side_read_their_own_marts(spark, tmp_path):
    for count in (1, 2):
        mart = spark.createDataFrame([("Drama", count, 8.0, 1.0)], MARTS["mart_stage1_genre_rating"][0])
        others = {n: spark.createDataFrame(MARTS[n][1], MARTS[n][0]) for n in ("mart_stage1_decade_rating", "mart_stage1_runtime_bins")}
        pub.publish_tables(spark, str(tmp_path / f"{count}"), {"mart_stage1_genre_rating": mart, **others})
    for count in (1, 2):
        pub.run_reports(spark, str(tmp_path / f"{count}"), str(tmp_path / f"{count}"), "stage1")
    assert [spark.read.option("header", True).csv(str(tmp_path / f"{c}" / "reports" / "stage1_genre_top10")).first().title_count for c in (1, 2)] == ["1", "2"]
    assert not spark.catalog.tableExists("mart_stage1_genre_rating")
