"""Mix the sources of a corpus to a token budget with a chosen balance.

Natural token shares are raised to an exponent and normalised.  At 1 the
sources keep their shares, at 0 all weigh the same; bisection finds the
largest exponent that gives the wanted entropy, or, where small sources would
be repeated too often, the smallest that respects the limit on repeats.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenstat.session import checkpointed

WORD = r"[^ \t-\r]+"
BLOCK_TOKENS = 200_000


def mix_sources(documents: DataFrame, balance: float = 0.97, most_repeats: float = 4.0, budget: int | None = None, seed: int = 1, use_all: bool = False) -> DataFrame:
    """Choose documents, some more than once, so that sources get their weights.

    ``balance`` is the wanted entropy of the weights as a share of the largest
    possible; no source gives more than ``most_repeats`` times its tokens.
    ``budget`` counts tokens (words) and is all the corpus has by default, so
    a source with more than its weight is used in part.  With ``use_all`` there
    is no budget: the largest source is used once and smaller ones more often.
    Returns a row for each use of a document: doc_id, source, n_tokens, epoch
    (1 for its first use) and turn; reading by epoch and turn visits whole
    blocks of documents in an order drawn anew for each epoch.  A source ends
    with the last document that fits its budget.

    A null source is a source of its own.  Documents without words cost
    nothing and come along with the blocks they are in.  Rows without an id
    are left out; repeated rows are chosen each for itself.
    """
    counted = checkpointed(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("group"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_tokens"),
        ).where("doc_id is not null")
    )
    totals = counted.groupBy("group").agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    weights = source_weights(totals, balance, most_repeats, budget, use_all)
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("tokens") / BLOCK_TOKENS))
    dealt = counted.join(weights, "group").withColumn("block", block)
    # Written out, so that only a row for each block is gathered by source below.
    blocks = checkpointed(dealt.groupBy("group", "block").agg(F.sum("n_tokens").alias("size"), F.first("wanted").alias("wanted"), F.first("tokens").alias("tokens")))
    # The last epoch takes blocks in its own order until the budget is used up.
    last = F.floor(F.col("wanted") / F.col("tokens"))
    order = Window.partitionBy("group").orderBy(F.xxhash64(F.lit(seed), last + 1, "group", "block"), "block")
    left = F.col("wanted") - last * F.col("tokens") - (F.sum("size").over(order) - F.col("size"))
    blocks = blocks.select("group", "block", last.alias("whole"), left.alias("left"))
    within = Window.partitionBy("group", "block").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    used = dealt.select("doc_id", "source", "group", "n_tokens", "block").join(blocks, ["group", "block"])
    used = used.withColumn("uses", F.col("whole") + (F.sum("n_tokens").over(within) <= F.col("left")).cast("long")).where("uses > 0")
    # Sources without any word have no weight; their documents are used once.
    wordless = counted.join(totals, "group", "left_anti").select("doc_id", "source", "group", "n_tokens", F.lit(0).cast("long").alias("block"), F.lit(1).cast("long").alias("uses"))
    used = used.select(wordless.columns).unionAll(wordless)
    used = used.select("doc_id", "source", "group", "n_tokens", "block", F.explode(F.sequence(F.lit(1).cast("long"), "uses")).alias("epoch"))
    return used.select("doc_id", "source", "n_tokens", "epoch", F.xxhash64(F.lit(seed), "epoch", "group", "block").alias("turn"))


def source_weights(totals: DataFrame, balance: float, most_repeats: float, budget: int | None, use_all: bool = False) -> DataFrame:
    """``totals`` (group, tokens) with the tokens wanted of each group."""
    # Groups of nearly the same size count together, so few rows come here however many groups there are.
    sizes = totals.groupBy(F.round(F.log("tokens"), 2).alias("size")).agg(F.count("*").alias("n"), F.sum("tokens").alias("tokens"), F.max("tokens").alias("largest")).collect()
    if not sizes:
        return totals.withColumn("wanted", F.col("tokens").cast("double"))
    groups = [(row.n, row.tokens / row.n) for row in sizes]
    if use_all:
        exponent = mixing_exponent(groups, balance, most_repeats, None)
        repeats = F.pow(F.lit(float(max(row.largest for row in sizes))) / F.col("tokens"), F.lit(1 - exponent))
        return totals.withColumn("wanted", F.col("tokens") * F.greatest(F.lit(1.0), F.least(repeats, F.lit(float(most_repeats)))))
    budget = budget or sum(n * tokens for n, tokens in groups)
    exponent = mixing_exponent(groups, balance, most_repeats, budget)
    norm = totals.agg(F.sum(F.pow("tokens", F.lit(exponent)))).first()[0]
    wanted = F.pow("tokens", F.lit(exponent)) * F.lit(budget / norm)
    return totals.withColumn("wanted", F.least(wanted, F.col("tokens") * F.lit(float(most_repeats))))


def mixing_exponent(groups: list[tuple[int, float]], balance: float, most_repeats: float, budget: float | None) -> float:
    """The exponent for groups given as (how many, tokens of each); without a budget, for using all of each."""

    def weights(x: float) -> list[tuple[int, float, float]]:
        norm = sum(n * tokens**x for n, tokens in groups)
        return [(n, tokens, tokens**x / norm) for n, tokens in groups]

    def balanced(x: float) -> bool:
        return -sum(n * w * math.log(w) for n, _, w in weights(x)) >= balance * math.log(sum(n for n, _ in groups))

    def too_often(x: float) -> bool:
        shares = weights(x)
        total = budget or max(tokens / w for _, tokens, w in shares)
        return any(w * total > most_repeats * tokens for _, tokens, w in shares)

    exponent = _boundary(balanced)
    return max(exponent, _boundary(too_often)) if too_often(exponent) else exponent


def _boundary(holds, steps: int = 50) -> float:
    """The largest exponent from 0 to 1 up to which a condition holds."""
    if holds(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return high if low else 0.0


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents to train on when sources are mixed to an even balance."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
