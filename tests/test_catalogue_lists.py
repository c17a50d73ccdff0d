"""Lists made from the catalogue, the market by month and rating effects, against plain SQL and NumPy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from screenstat.operators import effects
from screenstat.operators import feed as fd
from screenstat.operators import market as mk
from screenstat.operators import toplist as tl
from screenstat.operators.catalogue import merge_titles
from screenstat.plans import live_market as lm
from screenstat.plans import sql as refsql
from tests.oracle import assert_same, duck

TITLE = "tconst string, cat_primaryTitle string, cat_titleType string, cat_startYear int, cat_runtimeMinutes int, cat_genres string, cat_averageRating double, cat_numVotes bigint"
CRAWL = "crawl_id bigint, sort_by string, sort_order string, min_rating double, max_rating double, title_limit int"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("job", [ lm.market_by_month])
def test_jobs_match_reference(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, data_dir), duck(data_dir), refsql.load(job.__name__)) > 5


def test_last_month_is_the_refreshed_market(spark, sf0001):
    months = lm.market_by_month(spark, sf0001).cache()
    last = {r.genre: r for r in months.where(F.col("month") == months.agg(F.max("month")).first()[0]).collect()}
    after = {r.genre: r for r in lm.refresh_market_from_feed(spark, sf0001).where("count_after > 0").collect()}
    assert {g: (r.title_count, r.mean_rating) for g, r in last.items()} == {g: (r.count_after, pytest.approx(r.mean_rating_after)) for g, r in after.items()}


def test_all_summaries_of_a_month(spark, sf0001, tmp_path):
    from screenstat.operators.catalogue import clean_basics
    from screenstat.plans.feed import base_from
    from screenstat.sources.tables import read_basics, read_feed

    basics, base, feed = clean_basics(read_basics(spark, sf0001)), base_from(spark, sf0001), read_feed(spark, sf0001)
    tables = lm.publish_months(spark, str(tmp_path / "months"), basics, base, feed)
    current = fd.upsert_ratings(base, feed.where("observed_at < timestamp_ntz'2026-05-01'"))
    titles = merge_titles(basics, current).cache()
    for name in ("decade_summary", "runtime_bin_summary", "votes_bin_summary"):
        got = tables.read(f"monthly_{name}").where("month = date'2026-04-01'").drop("month")
        plain = lambda df: sorted((tuple(round(v, 7) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)
        assert plain(got) == plain(getattr(mk, name)(titles).select(got.columns)), name
    empty = lm.publish_months(spark, str(tmp_path / "none"), basics, base, feed.limit(0))
    assert empty.read("monthly_genre_summary").count() == 0


def test_effects_match_least_squares(spark):
    """Titles made up for the test."""
    draw = random.Random(3)
    rows = [(draw.choice([None, 1985, 1999, 2010]), draw.choice([None, 80, 100]), draw.choice([None, "Drama", "Drama,Comedy,Drama", " ,"]), round(draw.uniform(1, 10), 1), draw.choice([None, 7, 900])) for _ in range(200)]
    titles = spark.createDataFrame([*rows, (1990, 90, "Horror", None, 5)], "startYear int, runtimeMinutes int, genres string, averageRating double, numVotes bigint")
    found = {(r.factor, r.level): r for r in effects.rating_effects(titles).collect()}
    levels = [{("decade", str(y // 10 * 10) if y else ""), ("runtime_bin", {None: "", 80: "61-90", 100: "91-120"}[m]), ("votes_bin", {None: "", 7: "0-10", 900: "501-1k"}[v])} | {("genre", g.strip()) for g in (g or "").split(",") if g.strip() or not (g or "").strip(" ,")} for y, m, g, _, v in rows]
    names = sorted(set().union(*levels))
    assert found.keys() == {*names, ("all", "")}
    x = np.array([[name in own for name in names] + [True] for own in levels], float)
    y = np.array([r[3] for r in rows])
    penalty = np.eye(len(names) + 1)[:-1]
    expected = np.linalg.lstsq(np.vstack([x, penalty]), np.concatenate([y, np.zeros(len(names))]), rcond=None)[0]
    assert [found[n].effect for n in [*names, ("all", "")]] == pytest.approx(list(expected), abs=1e-8)
    assert all(found[n].titles == x[:, i].sum() and found[n].mean_rating == pytest.approx(y[x[:, i] > 0].mean()) for i, n in enumerate(names))
    assert effects.rating_effects(titles.limit(0)).count() == 0
