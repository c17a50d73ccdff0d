"""Streaming jobs over inputs split into arrival-ordered files, with a restart.

Each input table is copied into a scratch folder as several files written one
after another (oldest arrival first), so the file source sees them as
separate micro-batches; half the files are consumed, the query stops, the
rest arrive and the query resumes from its checkpoint.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from screenstat.operators import feed as fd
from screenstat.sources.snapshots import SnapshotTable
from screenstat.sources.tables import read_feed, read_pages
from screenstat.streaming import feed as sfeed
from screenstat.streaming import pages as spages


def _chunks(df, order_col, n):
    # One window over the whole small test table, to cut it in arrival order.
    w = df.withColumn("_q", F.ntile(n).over(Window.orderBy(order_col)))
    return [w.where(F.col("_q") == i + 1).drop("_q") for i in range(n)]


@pytest.fixture(scope="module")
def run_dir(scratch):
    return tempfile.mkdtemp(prefix="streams-", dir=scratch)


def _append(chunks, folder):
    for c in chunks:
        c.coalesce(1).write.mode("append").parquet(folder)


def test_latest_ratings_across_batches_and_restart(spark, sf001, run_dir):
    feed = read_feed(spark, sf001)
    parts = _chunks(feed, "received_at", 4)
    src, table, cp = (os.path.join(run_dir, "lr", x) for x in ("src", "table", "cp"))
    _append(parts[:2], src)
    sfeed.run_latest_ratings(spark, src, table, cp, max_files_per_trigger=1).awaitTermination()
    _append(parts[2:], src)
    sfeed.run_latest_ratings(spark, src, table, cp, max_files_per_trigger=1).awaitTermination()
    snapshots = SnapshotTable(spark, table)
    assert snapshots.current_version() == 4
    got = snapshots.read().drop("received_at")
    want = fd.latest_per_title(feed).drop("received_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_vote_velocity_across_batches_and_restart(spark, sf001, run_dir):
    feed = read_feed(spark, sf001)
    parts = _chunks(feed, "received_at", 4)
    src, out, cp = (os.path.join(run_dir, "vv", x) for x in ("src", "out", "cp"))
    _append(parts[:2], src)
    for q in sfeed.run_vote_velocity(spark, src, out, cp, max_files_per_trigger=1):
        q.awaitTermination()
    _append(parts[2:], src)
    for q in sfeed.run_vote_velocity(spark, src, out, cp, max_files_per_trigger=1):
        q.awaitTermination()
    written = spark.read.parquet(os.path.join(out, "vote_velocity"))
    assert written.groupBy("tconst", "day").count().where("count > 1").count() == 0  # in order, each day comes once
    emitted = sfeed.emitted_days(spark, out)
    batch = fd.vote_velocity(feed)
    assert emitted.count() > 0
    assert emitted.exceptAll(batch).count() == 0  # every emitted day is final and right
    whole = emitted.unionByName(sfeed.open_days(spark, cp).select(*emitted.columns))
    assert whole.exceptAll(batch).count() == 0 and batch.exceptAll(whole).count() == 0
    late = spark.read.parquet(os.path.join(out, "late_feed_rows"))
    want_late = fd.late_feed_rows(feed)
    assert late.exceptAll(want_late).count() == 0 and want_late.exceptAll(late).count() == 0


def test_vote_velocity_of_files_out_of_order(spark, sf0001, run_dir):
    feed = read_feed(spark, sf0001)
    parts = _chunks(feed, "received_at", 4)
    src, out, cp = (os.path.join(run_dir, "vo", x) for x in ("src", "out", "cp"))
    for i in (3, 0, 2, 1):
        _append([parts[i]], src)
        for q in sfeed.run_vote_velocity(spark, src, out, cp):
            q.awaitTermination()
    still_open = sfeed.open_days(spark, cp)
    got, want = sfeed.emitted_days(spark, out).unionByName(still_open), fd.vote_velocity(feed)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    newest = feed.agg(F.max("observed_at").alias("newest"))
    want_open = want.join(newest, F.expr("newest <= cast(date_add(day, 3) as timestamp_ntz)")).drop("newest")
    assert want_open.count() > 0
    assert still_open.exceptAll(want_open).count() == 0 and want_open.exceptAll(still_open).count() == 0


def test_incomplete_crawls_are_reported(spark, run_dir):
    """Pages made up for the test: crawl 1 ends on an empty first page, 2 lacks its
    first page, 3 its second, 4 says that it has no more."""
    page = lambda more, *ids: json.dumps({"data": {"titleSearch": {"edges": [{"node": {"title": {"id": i, "titleText": {"text": i}}}} for i in ids], "pageInfo": {"endCursor": "c", "hasNextPage": more}}}})
    rows = [(1, 1, page(True)), (2, 2, page(True, "tt1")), (3, 1, page(True, "tt1")), (3, 3, page(False, "tt2")), (4, 1, page(False, "tt1"))]
    pages = spark.createDataFrame(rows, "crawl_id long, page_no int, payload string").selectExpr("crawl_id", "page_no", "cast(null as string) as request_after", "timestamp_ntz'2026-01-01 00:00:00' as fetched_at", "payload")
    crawls = spark.createDataFrame([(i, 100) for i in range(1, 5)], "crawl_id long, title_limit int")
    src, out, cp = (os.path.join(run_dir, "open", x) for x in ("src", "out", "cp"))
    _append([pages], src)
    spages.run_ranked_lists(spark, src, out, cp, crawls).awaitTermination()
    assert {(r.crawl_id, r.pages_in_prefix) for r in spages.incomplete_crawls(spark, out).collect()} == {(2, 0), (3, 1)}
    assert {r.crawl_id for r in spark.read.parquet(os.path.join(out, "lists")).collect()} == {4}
