"""Logged conversations as training texts, each kept once at its full length.

A chat log often stores a conversation anew after every turn.  A rolling hash
of its turns names each prefix, so a snapshot is one whose last hash is a
prefix hash of a longer conversation.  Snapshots go before any text is
rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations that are no prefix of another one.

    Turns are ordered by ``turn``, ties by role and text; exactly repeated
    rows count once.  Of conversations with equal turns the one with the
    smallest conv_id stays.  A null role or text counts as empty, turns
    without a number come first, and rows without a conv_id are left out.
    Returns conv_id, n_turns and turns, an array of (turn, role, text).  Other
    columns are ignored.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    whole = conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    turns = whole.select("conv_id", F.size("turns").alias("n"), F.posexplode("turns").alias("place", "t"))
    # Two 64-bit hashes for each prefix, each made from the one before it.
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rolling = lambda *parts: F.bit_xor(F.xxhash64(*parts)).over(so_far)
    hashed = turns.select("conv_id", (F.col("place") == F.col("n") - 1).alias("last"), F.struct("place", rolling("place", "t.role", "t.text").alias("a"), rolling("t.text", "t.role", "place").alias("b")).alias("hash"))
    ends = hashed.where("last")
    longest = ends.groupBy("hash").agg(F.min("conv_id").alias("conv_id"))
    inner = hashed.where("not last").select("hash").distinct()
    kept = longest.join(inner, "hash", "left_anti").select("conv_id")
    return whole.join(kept, "conv_id").select("conv_id", F.size("turns").cast("long").alias("n_turns"), "turns")


def render_chats(conversations: DataFrame, turn_format: str = "<|%s|>\n%s<|end|>\n") -> DataFrame:
    """One text for each maximal conversation, its turns written one after the
    other by ``turn_format`` (role, then text).  Returns conv_id, n_turns and text."""
    turns = F.transform("turns", lambda t: F.format_string(turn_format, t["role"], t["text"]))
    return maximal_conversations(conversations).select("conv_id", "n_turns", F.array_join(turns, "").alias("text"))


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation of the log as one training text."""
    return render_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
