"""The jobs write every output they promise, and keep outputs unless forced."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from screenstat.plans import market as pm
from screenstat.plans import toplist as pt


@pytest.fixture(scope="module")
def out(spark, sf0001, scratch):
    folder = tempfile.mkdtemp(prefix="jobs-", dir=scratch)
    pm.run_market_analysis(spark, sf0001, folder)
    pt.run_top_list_analysis(spark, sf0001, folder, titles_path=os.path.join(folder, "titles"))
    return folder


def test_top_lists_without_a_catalogue(spark, sf0001, tmp_path):
    """Crawls alone are enough: the folder has no catalogue or rating dump."""
    for name in ("crawl_requests", "ranked_lists", "api_pages"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    profile = pt.run_standalone_analysis(spark, str(tmp_path), str(tmp_path / "out"))
    base = tmp_path / "out" / "standalone"
    read = lambda name: spark.read.parquet(str(base / name))
    titles = {r.crawl_id: r.n for r in profile.groupBy("crawl_id").agg(F.sum("title_count").alias("n")).collect()}
    assert titles and titles == {r.crawl_id: r["count"] for r in read("lists").groupBy("crawl_id").count().collect()}
    assert all("genre_penetration" in r.skipped for r in read("analysis_audit").collect())
    assert read("strategy_recommendations").where("recommendation_key = 'target_genres_by_penetration'").count() == 0
    assert not (base / "genre_penetration").exists()
