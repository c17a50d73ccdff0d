"""Market sums against summaries over joined rows, and updates against rebuilds."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from screenstat.operators import catalogue as cat
from screenstat.operators import feed as fd
from screenstat.operators import market as mk
from screenstat.operators import sums as ms
from screenstat.plans import live_market as lm
from screenstat.plans import market as pm
from screenstat.plans import sql as refsql
from screenstat.sources.published import PublishedTables
from screenstat.sources.tables import read_basics, read_feed, read_ratings
from tests.oracle import assert_same, duck


def rows(df, digits=9):
    return sorted((tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(lm.refresh_market_from_feed(spark, data_dir), duck(data_dir), refsql.load("refresh_market_from_feed")) > 5


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def dumps(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, cat.clean_basics(read_basics(spark, data_dir)).cache(), cat.clean_ratings(read_ratings(spark, data_dir)).cache()


def test_summaries_from_sums(dumps):
    _, basics, ratings = dumps
    titles = cat.merge_titles(basics, ratings).cache()
    found = ms.summaries(ms.market_sums(basics, ratings))
    for name, summary in found.items():
        expected = getattr(mk, name)(titles)
        assert summary.columns == expected.columns
        assert rows(summary, 7) == rows(expected, 7)


def test_sweep_repeats_the_stability_checks(spark, dumps):
    data_dir, basics, ratings = dumps
    titles = cat.merge_titles(basics, ratings).cache()
    swept = lm.market_vote_threshold_sweep(spark, data_dir).cache()
    assert swept.count() == 70
    for t in (10, 1000, 50_000):
        expected = {r.metric: r for r in mk.robustness_summary(titles, hc_threshold=t).collect()}
        found = {r.metric: r for r in swept.where(F.col("min_votes") == t).collect()}
        assert found.keys() == expected.keys()
        for metric, r in found.items():
            for c in ("full_value", "hc_value", "abs_diff", "threshold"):
                assert r[c] == (None if expected[metric][c] is None else pytest.approx(expected[metric][c], abs=1e-6)), (t, metric, c)
            assert r.changed_flag == expected[metric].changed_flag


def test_sweep_without_titles(spark, dumps):
    _, basics, ratings = dumps
    swept = ms.threshold_sweep(ms.profile(ms.market_sums(basics.limit(0), ratings.limit(0))))
    assert swept.count() == 70 and swept.where("changed_flag").count() == 0


def test_repeated_ids_multiply_counts_not_rows(spark):
    """One id, made up for the test, with 3,000 catalogue lines and 2,000 ratings."""
    basics = spark.range(3000).select(F.lit("tt1").alias("tconst"), F.lit(1994).alias("startYear"), F.lit(90).alias("runtimeMinutes"), F.lit("Drama, Drama,Crime").alias("genres"))
    ratings = spark.range(2000).select(F.lit("tt1").alias("tconst"), (F.col("id") % 10 / 10 + 5).alias("averageRating"), F.when(F.col("id") % 4 > 0, 600 + F.col("id") % 2).alias("numVotes"))
    sums = ms.market_sums(basics, ratings)
    found = {(r.dim, r.key): (r.n, float(r.ratings), int(r.votes)) for r in sums.groupBy("dim", "key").agg(*(F.sum(c).alias(c) for c in ("n", "ratings", "votes"))).collect()}
    pairs = 3000 * 2000
    assert found[("genre", "Crime")] == found[("decade", "1990")] == (pairs, pytest.approx(5.45 * pairs), 3000 * sum(600 + i % 2 for i in range(2000) if i % 4))
    assert found[("genre", "Drama")][0] == 2 * pairs
    assert found[("votes", "501-1k")][0] == pairs * 3 // 4


def test_updates_in_any_order_equal_a_rebuild(spark, sf0001, tmp_path):
    basics = cat.clean_basics(read_basics(spark, sf0001)).cache()
    base = fd.rating_base(cat.clean_ratings(read_ratings(spark, sf0001))).cache()
    feed = read_feed(spark, sf0001).cache()
    deal = F.pmod(F.xxhash64("tconst", "observed_at", "received_at"), F.lit(3))
    root = str(tmp_path / "market")
    first = lm.start_market(spark, root, basics, base)
    parts = [feed.where(deal == i) for i in range(3)]
    random.Random(3).shuffle(parts)
    for part in [*parts, parts[0]]:  # the last part comes twice
        last = lm.refresh_market(spark, root, basics, part)
    tables = PublishedTables(spark, root)
    now = fd.upsert_ratings(base, feed)
    assert rows(tables.read("current_ratings").select(now.columns)) == rows(now)
    rebuilt = ms.market_sums(basics, now.select("tconst", "averageRating", "numVotes"))
    assert rows(tables.read("market_sums")) == rows(rebuilt.select(tables.read("market_sums").columns))
    changes = lm.market_changes(spark, root, first, last)
    assert changes.where("count_after < count_before").count() == 0
    # Earlier commits stay readable.
    assert rows(tables.read("genre_summary", first)) == rows(ms.summaries(ms.market_sums(basics, base))["genre_summary"])


def test_a_failed_run_changes_nothing(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path / "set"))
    assert tables.publish({"a": spark.range(3), "b": spark.range(2)}) == {"a": 3, "b": 2}
    broken = spark.range(5).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception):
        tables.publish({"a": spark.range(9), "b": broken})
    assert tables.read("a").count() == 3 and tables.read("b").count() == 2
    assert tables.publish({"a": spark.range(4)}, "append") == {"a": 4}
    assert tables.read("a").count() == 7 and tables.read("a", 1).count() == 3
    with pytest.raises(FileExistsError):
        tables.publish({"b": spark.range(1)}, "fail")


def test_commits_by_name_in_sql(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path / "named"))
    tables.publish({"numbers": spark.range(3)})
    first = tables.register("test_marts")
    tables.publish({"numbers": spark.range(2)}, "append")
    second = tables.register("test_marts")
    other = spark.newSession()
    assert other.table(f"{first}.numbers").count() == 3 and other.table(f"{second}.numbers").count() == 5
