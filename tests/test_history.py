"""Changes between crawls and ratings at crawl time, on small made-up lists."""

from __future__ import annotations

from datetime import datetime

import pytest
from screenstat.plans import toplist
from screenstat.sources.tables import read_crawls, read_feed


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 3, day, hour)


@pytest.fixture(scope="module")
def crawls(spark):
    settings = "crawl_id long, requested_at timestamp_ntz, min_rating double, max_rating double, locale string, sort_by string, sort_order string, title_limit int"
    rows = [(1, at(2, 12), "en"), (2, at(4), "en"), (3, at(5), "en"), (4, at(5), "en"), (5, at(1), "de")]
    return spark.createDataFrame([(i, t, 1.0, 9.0, locale, "votes", "desc", 50) for i, t, locale in rows], settings)


@pytest.fixture(scope="module")
def lists(spark):
    # Crawl 4 has no list; tt9 enters crawl 3 below the top two.
    ranks = {1: ["tt1", "tt2"], 2: ["tt2", "tt3"], 3: ["tt2", "tt3", "tt9"], 5: ["tt1"]}
    rows = [(crawl, rank, title, 5.0, 10) for crawl, titles in ranks.items() for rank, title in enumerate(titles, 1)]
    return spark.createDataFrame(rows, "crawl_id long, rank long, tconst string, averageRating double, numVotes long")


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_whole_tables_keep_their_laws(spark, sf001, odd, table):
    folder = {"sf0.01": sf001, "odd": odd}[table]
    stability = toplist.crawl_settings_stability(spark, folder).collect()
    assert sum(r.crawls for r in stability) == read_crawls(spark, folder).count()
    seen = toplist.top_lists_as_of_crawl(spark, folder)
    assert seen.count() == toplist.every_list_from(spark, folder).count()
    assert seen.join(read_crawls(spark, folder), "crawl_id").where("observed_at > requested_at").count() == 0
    assert read_feed(spark, folder).limit(1).count() == 0 or seen.where("observed_at is not null").count() > 0
