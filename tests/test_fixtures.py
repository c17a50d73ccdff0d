"""Seven hand-made titles with results worked out by hand.

The rows are made up for the test: they sit on bin edges, repeat a genre
token, carry ``Unknown``, a trailing comma, nulls and an out-of-range runtime.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from screenstat.operators import toplist as tl
from screenstat.plans import market as pm

N = "\\N"
# tconst, startYear, runtimeMinutes, genres, averageRating, numVotes
TITLES = [
    ("tt01", "1994", "60", "Drama,Crime", "9.0", "1000"),
    ("tt02", "1999", "61", "Drama", "7.0", "999"),
    ("tt03", "2000", "0", "Comedy, Drama,", "6.0", "10"),
    ("tt04", "2009", "10000", "Comedy,Comedy", "8.0", "5000"),
    ("tt05", N, "240", "Unknown", "5.0", "11"),
    ("tt06", "2005", N, N, "4.0", N),
    ("tt07", "1990", "90", "Drama", None, None),
]


@pytest.fixture(scope="module")
def data_dir(spark, scratch):
    folder = tempfile.mkdtemp(prefix="fixture-", dir=scratch)
    basics = [(t, "movie", f"Title {t}", f"Title {t}", "0", y, N, r, g) for t, y, r, g, _, _ in TITLES]
    spark.createDataFrame(
        basics, "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, "
        "startYear string, endYear string, runtimeMinutes string, genres string",
    ).coalesce(1).write.parquet(os.path.join(folder, "title_basics.parquet"))
    ratings = [(t, a, v) for t, _, _, _, a, v in TITLES if a is not None]
    spark.createDataFrame(ratings, "tconst string, averageRating string, numVotes string").coalesce(1).write.parquet(
        os.path.join(folder, "title_ratings.parquet")
    )
    return folder


def _rows(df, *cols):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in (r[c] for c in cols)) for r in df.collect()]


def test_genre_summary(spark, data_dir):
    got = _rows(pm.genre_summary(spark, data_dir), "genre", "title_count", "mean_rating")
    assert got == [("Crime", 1, 9.0), ("Comedy", 3, 7.333333), ("Drama", 3, 7.333333), ("Unknown", 1, 5.0)]


def test_decade_summary(spark, data_dir):
    assert _rows(pm.decade_summary(spark, data_dir), "decade", "title_count", "mean_rating") == [
        (1990, 2, 8.0), (2000, 3, 6.0)
    ]


def test_runtime_bins(spark, data_dir):
    got = _rows(pm.runtime_bin_summary(spark, data_dir), "runtime_bin", "title_count", "mean_rating")
    assert got == [("0-60", 2, 7.5), ("61-90", 1, 7.0), ("91-120", 0, None), ("121-150", 0, None),
                   ("151-180", 0, None), ("181-240", 1, 5.0), ("241+", 0, None)]


def test_votes_bins(spark, data_dir):
    got = {r.votes_bin: (r.title_count, r.mean_rating) for r in pm.votes_bin_summary(spark, data_dir).collect()}
    assert len(got) == 11
    assert got["0-10"] == (1, 6.0) and got["11-50"] == (1, 5.0)
    assert got["501-1k"] == (2, 8.0) and got["1k-5k"] == (1, 8.0)
    assert sum(n for n, _ in got.values()) == 5


def test_subset_comparison(spark, data_dir):
    got = _rows(pm.subset_comparison(spark, data_dir), "subset", "rows", "mean_rating", "mean_votes")
    assert got == [("full", 7, 6.5, 1404.0), ("numVotes>=1000", 2, 8.5, 3000.0)]


def test_decade_top_genres(spark, data_dir):
    got = _rows(pm.decade_top_genre_by_count(spark, data_dir), "decade", "genre", "title_count", "mean_rating")
    assert got == [(1990, "Drama", 2, 8.0), (2000, "Comedy", 3, 7.333333)]
    assert pm.decade_top_genre_by_rating(spark, data_dir).count() == 0


def test_robustness(spark, data_dir):
    got = {r.metric: r for r in pm.robustness_summary(spark, data_dir).collect()}

    def check(metric, full, hc, diff, flag):
        r = got[metric]
        assert (round(r.full_value, 6), round(r.hc_value, 6), round(r.abs_diff, 6)) == (full, hc, diff), metric
        assert r.changed_flag is flag, metric

    check("overall_mean_rating_diff", 6.5, 8.5, 2.0, True)
    check("decade_mean_abs_diff", 7.0, 8.5, 1.5, True)
    check("runtime_bin_mean_abs_diff", 6.5, 9.0, 1.5, True)
    check("votes_bin_mean_abs_diff", 6.75, 8.5, 0.5, True)
    corr = got["runtime_rating_corr_diff"]
    assert round(corr.hc_value, 9) == -1.0 and corr.changed_flag is True
    for metric in ("genre_mean_abs_diff", "genre_top10_rank_shift_max"):
        assert got[metric].abs_diff is None and got[metric].changed_flag is False


def test_top_list_summaries(spark, data_dir):
    titles = pm.titles_from(spark, data_dir)
    enriched = titles.select(
        F.lit(1).cast("bigint").alias("crawl_id"), F.lit(1).cast("bigint").alias("rank"), "tconst",
        F.col("primaryTitle").alias("title"), "titleType", "startYear", "runtimeMinutes", "genres",
        "averageRating", "numVotes", F.lit("").alias("title_url"),
        (F.floor(F.col("startYear") / 10) * 10).cast("int").alias("decade"),
    )
    structure = _rows(tl.top_genre_structure(enriched), "genre", "title_count", "mean_rating")
    assert structure == [("Drama", 4, 7.333333), ("Comedy", 2, 7.333333), ("Crime", 1, 9.0)]
    bins = {r.runtime_bin: (r.title_count, r.mean_rating) for r in tl.top_runtime_bins(enriched).collect()}
    assert bins["241+"] == (1, 8.0) and bins["0-60"] == (2, 7.5) and bins["181-240"] == (1, 5.0)
    th = tl.winner_thresholds(enriched).first()
    assert (th.rating_p75, th.votes_p75) == (7.75, 1000.0)
    winners = sorted(r.tconst for r in tl.flag_core_winners(enriched).where("core_winner").collect())
    assert winners == ["tt01", "tt04"]


def test_dirty_ranked_list(spark):
    # Made-up crawler rows: a repeat at a worse rank, padded and person ids, a junk rank, a null id.
    raw = spark.createDataFrame(
        [
            (5, "3", "tt2", "B again"), (5, "1", " tt2 ", " B "), (5, "2", "nm1", "Person"),
            (5, "x", "tt9", None), (5, "2", "tt5", "E"), (5, "2", "tt4", "D"), (5, "7", None, "No id"),
        ],
        "crawl_id bigint, rank string, tconst string, title string",
    )
    lists = tl.clean_ranked_list(raw)
    got = [(r.rank, r.tconst, r.title) for r in lists.orderBy("rank").collect()]
    assert got == [(1, "tt2", "B"), (2, "tt4", "D"), (3, "tt5", "E"), (4, "tt9", "")]
    audit = tl.cleaning_audit(raw, lists).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_dropped) == (7, 4, 3)
    assert audit.null_counts_after["title"] == 0 and audit.null_counts_after["title_url"] == 4
    again = tl.clean_ranked_list(lists)
    assert again.exceptAll(lists).count() == 0 and lists.exceptAll(again).count() == 0
