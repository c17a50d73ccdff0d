"""Approximate queries checked against exact answers computed independently in DuckDB."""

from __future__ import annotations

from collections import defaultdict

from screenstat.plans import market as pm
from screenstat.plans import sql as refsql
from screenstat.plans import toplist as pt
from tests.oracle import duck, rows_of_sql


def _within_rank(values, est, q):
    """``est`` is one of ``values`` at a 1-based position within max(1, 1% of n) of q * n."""
    values = sorted(values)
    n = len(values)
    slack = max(1.0, 0.01 * n)
    target = q * n
    return any(v == est and abs((i + 1) - target) <= slack for i, v in enumerate(values))


def test_genre_rating_quartiles(spark, sf001):
    con = duck(sf001)
    _, token_rows = rows_of_sql(con, refsql.load("genre_token_ratings"))
    by_genre = defaultdict(list)
    for g, r in token_rows:
        by_genre[g].append(r)
    got = pm.approx_genre_rating_quantiles(spark, sf001).collect()
    assert {r.genre for r in got} == set(by_genre)
    for r in got:
        vals = by_genre[r.genre]
        assert r.n == len(vals)
        assert r.rating_p25 <= r.rating_p50 <= r.rating_p75
        for q, est in ((0.25, r.rating_p25), (0.5, r.rating_p50), (0.75, r.rating_p75)):
            assert _within_rank(vals, est, q), (r.genre, q, est)


def test_distinct_titles_by_genre(spark, sf001):
    con = duck(sf001)
    _, exact = rows_of_sql(con, refsql.load("distinct_titles_by_genre"))
    truth = dict(exact)
    got = {r.genre: r.titles_est for r in pm.approx_distinct_titles_by_genre(spark, sf001).collect()}
    assert set(got) == set(truth)
    for g, n in truth.items():
        assert abs(got[g] - n) <= 0.05 * n, (g, got[g], n)


def test_approx_winner_thresholds(spark, sf001):
    enriched = pt.enrich_top_list(spark, sf001).collect()
    by_crawl = defaultdict(lambda: ([], []))
    for r in enriched:
        if r.averageRating is not None:
            by_crawl[r.crawl_id][0].append(r.averageRating)
        if r.numVotes is not None:
            by_crawl[r.crawl_id][1].append(float(r.numVotes))
    for r in pt.approx_winner_thresholds(spark, sf001).collect():
        ratings, votes = by_crawl[r.crawl_id]
        assert r.n_rating == len(ratings) and r.n_votes == len(votes)
        assert (r.rating_p75_est is None) == (not ratings)
        if ratings:
            assert _within_rank(ratings, r.rating_p75_est, 0.75)
        if votes:
            assert _within_rank(votes, r.votes_p75_est, 0.75)
