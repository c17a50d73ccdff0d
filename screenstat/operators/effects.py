"""What each trait of a title adds to its rating when the others are held equal.

A ridge regression over the levels of all factors.  Spark reduces the titles
to sums for each pair of levels, which is all that the equations need; their
number grows with the levels, a few hundred, and not with the titles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstat.functions.bins import MARKET_RUNTIME_BINS, MARKET_VOTES_BINS
from screenstat.functions.genres import genre_tokens
from screenstat.functions.time import decade_of

EFFECTS = "factor string, level string, titles bigint, mean_rating double, effect double"
_EVERY = ("all", "")


def factor_levels(titles: DataFrame) -> DataFrame:
    """For each combination of levels among rated titles: the levels, the
    titles and the sum of their ratings.  A factor without a value has the
    empty level."""
    level = lambda factor, c: F.struct(F.lit(factor).alias("factor"), F.coalesce(c.cast("string"), F.lit("")).alias("level"))
    tokens = F.array_sort(F.array_distinct(genre_tokens("genres")))
    genres = F.transform(F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(""))), lambda t: level("genre", t))
    one = [level("all", F.lit("")), level("decade", decade_of("startYear")), level("runtime_bin", MARKET_RUNTIME_BINS.label("runtimeMinutes")), level("votes_bin", MARKET_VOTES_BINS.label("numVotes"))]
    rated = titles.where("averageRating is not null")
    return rated.groupBy(F.concat(F.array(*one), genres).alias("levels")).agg(F.count("*").alias("n"), F.sum("averageRating").alias("rating"))


def rating_effects(titles: DataFrame) -> DataFrame:
    """Per factor level: its titles, their mean rating, and the level's effect.

    A title's predicted rating is the constant (factor ``all``) plus the
    effects of its levels; they minimise the squared errors plus the squared
    effects.  The equations are solved on the driver, a square of the number
    of levels in size.
    """
    combined = factor_levels(titles)
    pairs = combined.select(F.explode("levels").alias("a"), "levels", "n", "rating").select("a", F.explode("levels").alias("b"), "n", "rating")
    sums = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("rating").alias("rating")).collect()
    at = {key: i for i, key in enumerate(sorted({(r.a.factor, r.a.level) for r in sums}))}
    if not at:
        return titles.sparkSession.createDataFrame([], EFFECTS)
    together, ratings = np.zeros((len(at), len(at))), np.zeros(len(at))
    for r in sums:
        i, j = at[r.a.factor, r.a.level], at[r.b.factor, r.b.level]
        together[i, j] = r.n
        if i == j:
            ratings[i] = r.rating
    counts = together.diagonal().copy()
    costs = np.ones(len(at))
    costs[at[_EVERY]] = 0  # the constant is free
    # Ratings are taken from their mean, which only moves the constant, so little is lost to rounding.
    mean = ratings[at[_EVERY]] / counts[at[_EVERY]]
    effects = np.linalg.solve(together + np.diag(costs), ratings - mean * counts)
    effects[at[_EVERY]] += mean
    effects[np.abs(effects) < 1e-9] = 0.0
    rows = [(*key, int(counts[i]), float(ratings[i] / counts[i]), float(effects[i])) for key, i in at.items()]
    return titles.sparkSession.createDataFrame(rows, EFFECTS)
