"""Rating-feed queries against reference SQL, plus laws of the merge."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from screenstat.operators import feed as fd
from screenstat.plans import feed as pf
from screenstat.plans import sql as refsql
from screenstat.sources.tables import read_feed
from tests.oracle import assert_same, duck, rows_of_sql

CASES = [
    ("dedup_rating_feed", "dedup_rating_feed"),
    ("late_feed_rows", "late_feed_rows"),
    ("vote_velocity", "vote_velocity"),
    ("top_vote_gainers", "top_vote_gainers"),
    ("ratings_feed_drift", "ratings_feed_drift"),
    ("upsert_ratings", "upsert_ratings_from_feed"),
    ("upsert_ratings_from_feed", "upsert_ratings_from_feed"),
    ("approx_daily_active_titles", "daily_active_titles"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.mark.parametrize("query,sql_name", CASES)
def test_feed_query_matches_sql(spark, data_dir, query, sql_name):
    con = duck(data_dir)
    assert_same(getattr(pf, query)(spark, data_dir), con, refsql.load(sql_name))


def test_heavy_hitters_within_bounds(spark, data_dir):
    con = duck(data_dir)
    _, exact = rows_of_sql(con, "SELECT tconst, count(*) FROM rating_feed GROUP BY 1 ORDER BY 2 DESC, 1")
    n = sum(c for _, c in exact)
    truth = dict(exact)
    kth = exact[min(99, len(exact) - 1)][1]
    got = {r.tconst: r.rows_est for r in pf.approx_top_feed_titles(spark, data_dir).collect()}
    assert len(got) == min(100, len(exact))
    for t, est in got.items():
        assert abs(truth[t] - est) <= 0.001 * n
        assert truth[t] >= kth - 0.002 * n
    for t, c in exact:
        if c > kth + 0.002 * n:
            assert t in got


def test_merge_is_idempotent_and_order_free(spark, sf001, scratch):
    base = pf.base_from(spark, sf001)
    feed = read_feed(spark, sf001)
    path = os.path.join(scratch, "merge-law")
    halves = feed.randomSplit([0.5, 0.5], seed=7)
    pf.merge_feed_into_ratings(spark, path, base, halves[1])
    pf.merge_feed_into_ratings(spark, path, base, halves[0])
    v = pf.merge_feed_into_ratings(spark, path, base, feed)
    from screenstat.sources.snapshots import SnapshotTable

    got = SnapshotTable(spark, path).read(v).drop("received_at")
    expected = fd.upsert_ratings(base, feed)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_late_rule_boundary(spark):
    # Made-up feed rows around the allowance: the day ends at midnight and two days more are allowed.
    rows = spark.createDataFrame(
        [
            ("tt1", 7.0, 10, "2026-03-01 23:59:59", "2026-03-04 00:00:00"),
            ("tt1", 7.0, 10, "2026-03-01 00:00:00", "2026-03-04 00:00:01"),
        ],
        "tconst string, averageRating double, numVotes bigint, observed_at string, received_at string",
    ).select("tconst", "averageRating", "numVotes",
             F.col("observed_at").cast("timestamp_ntz").alias("observed_at"),
             F.col("received_at").cast("timestamp_ntz").alias("received_at"))
    late = fd.late_feed_rows(rows).collect()
    assert len(late) == 1 and late[0].delay_seconds == 3 * 86400 + 1
