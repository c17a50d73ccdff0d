"""Physical-plan checks: what Spark will run, not just what it returns."""

from __future__ import annotations

import pytest

from screenstat.plans import feed as pf
from screenstat.plans import market as pm
from screenstat.plans import toplist as pt

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

NATIVE = [
    (pm, "genre_summary"), (pm, "decade_summary"), (pm, "runtime_bin_summary"), (pm, "compare_genres"),
    (pm, "decade_top_genre_by_count"), (pm, "rating_trend_by_genre"), (pm, "join_orphans"),
    (pt, "clean_ranked_list"), (pt, "enrich_top_list"), (pt, "top_genre_trends"), (pt, "crawl_rank_changes"),
    (pt, "list_appearances"), (pf, "dedup_rating_feed"), (pf, "upsert_ratings"), (pf, "top_vote_gainers"),
    (pf, "vote_velocity"), (pf, "ratings_feed_drift"),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", NATIVE, ids=[n for _, n in NATIVE])
def test_native_queries_stay_in_the_jvm(spark, sf001, mod, name):
    plan = plan_of(getattr(mod, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in PAIR_NODES), name


@pytest.mark.parametrize("mod,name", [ (pf, "approx_top_feed_titles")])
def test_python_steps_do_not_pair_rows(spark, sf001, mod, name):
    plan = plan_of(getattr(mod, name)(spark, sf001))
    assert not any(node in plan for node in PAIR_NODES)


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = plan_of(pf.top_vote_gainers(spark, sf001))
    assert "ReadSchema: struct<tconst:string,numVotes:bigint,observed_at:timestamp_ntz>" in plan
    assert "IsNotNull(numVotes)" in plan
    plan = plan_of(pf.dedup_rating_feed(spark, sf001))
    assert "received_at" in plan
    plan = plan_of(pm.decade_summary(spark, sf001))
    assert "title_basics.parquet" in plan and "primaryTitle" not in plan


def test_monthly_ranking_is_a_partial_top_k(spark, sf001):
    plan = plan_of(pf.top_vote_gainers(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_enrichment_reads_only_listed_titles(spark, sf001):
    plan = plan_of(pt.enrich_top_list(spark, sf001))
    assert "LeftSemi" in plan


def test_market_profile_scans_each_dump_once(spark, sf001):
    from screenstat.operators import market as mk

    titles = pm.titles_from(spark, sf001)
    plan = plan_of(mk.market_profile(titles, mk.DIMENSIONS + ("genre",)))
    assert plan.count("title_basics.parquet") == 1
    assert plan.count("title_ratings.parquet") == 1
