"""Rating periods against plain SQL, applied in parts and out of order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from screenstat.operators import feed as fd
from screenstat.plans import feed as pf
from screenstat.plans import sql as refsql
from screenstat.sources.tables import read_feed
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(pf.rating_history(spark, data_dir), duck(data_dir), refsql.load("rating_history")) > 100


def test_parts_in_any_order_give_the_same_history(spark, sf0001, tmp_path):
    feed = read_feed(spark, sf0001)
    deal = F.pmod(F.xxhash64("tconst", "observed_at", "received_at", "numVotes"), F.lit(4))
    for part in (2, 0, 3, 0, 1):  # one part comes twice
        tables = pf.add_to_history(spark, str(tmp_path / "history"), feed.where(deal == part))
    found, expected = tables.read("rating_history"), fd.rating_periods(feed)
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_late_rows_split_and_join_periods(spark, tmp_path):
    """Observations made up for the test."""
    feed = lambda rows: spark.createDataFrame(rows, "tconst string, averageRating double, numVotes bigint, observed_at string, received_at string").withColumns(
        {c: F.col(c).cast("timestamp_ntz") for c in ("observed_at", "received_at")}
    )
    at = lambda day, hour=0: f"2026-03-{day:02} {hour:02}:30:00"
    root = str(tmp_path / "history")
    read = lambda tables: [(r.averageRating, r.valid_from.day, r.valid_to and r.valid_to.day, r.first_votes, r.last_votes, r.observations) for r in tables.read("rating_history").orderBy("valid_from").collect()]
    tables = pf.add_to_history(spark, root, feed([("tt1", 7.0, 10, at(1), at(1)), ("tt1", 7.0, 30, at(9), at(9)), ("tt1", 7.0, 31, at(9, 5), at(9, 5))]))
    assert read(tables) == [(7.0, 1, None, 10, 31, 3)]
    tables = pf.add_to_history(spark, root, feed([("tt1", 8.0, 20, at(5), at(12))]))
    assert read(tables) == [(7.0, 1, 5, 10, 10, 1), (8.0, 5, 9, 20, 20, 1), (7.0, 9, None, 30, 31, 2)]
    tables = pf.add_to_history(spark, root, feed([("tt1", 7.0, 21, at(5), at(13)), ("tt1", None, 5, at(6), at(13))]))
    assert read(tables) == [(7.0, 1, None, 10, 31, 4)]
