"""Jobs that run side by side, failed writes, empty inputs and genres that differ by case."""

from __future__ import annotations

import os

from screenstat.operators import market
from screenstat.plans import market as market_plans
from screenstat.plans import toplist
from screenstat.session import data_slug, output_root


def test_runs_have_folders_of_their_own(spark):
    assert output_root(spark, "/a/x") != output_root(spark, "/a/x")
    assert data_slug("/a/x") != data_slug("/b/x")


def test_fixed_rows_without_titles(spark, sf0001):
    none = market_plans.titles_from(spark, sf0001).limit(0)
    assert market.subset_comparison(none).count() == 2
    assert market.runtime_rating_corr(none).count() == 2
    assert market.robustness_summary(none).count() == 7


def test_pivot_keeps_genres_that_differ_by_case(spark, sf001, scratch):
    pivot = toplist.decade_genre_pivot(spark, sf001)
    assert {"Drama", "drama (2)"} <= set(pivot.columns)
    pivot.write.parquet(os.path.join(scratch, "pivot"))
