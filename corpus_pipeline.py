"""Prepare a document table for training: each stage works on what the one
before it kept, and the last writes the token ids.

Every stage takes (spark, docs, data_dir) and returns a DataFrame.  All but
the last return the columns of docs.  Stages are written out in between, so a
lost executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.llm.decontaminate import benchmark_matches
from screenstat.llm.mixing import mix_sources
from screenstat.llm.quality import judge_quality
from screenstat.llm.similarity import similar_documents
from screenstat.llm.tokens import token_file
from screenstat.session import checkpointed


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return docs.join(judge_quality(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").where("doc_id is not null").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    others = similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").where("doc_id is not null").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    found = benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of smaller sources repeated as the mix of sources uses them."""
    uses = mix_sources(docs, use_all=True).groupBy("doc_id").agg(F.max("epoch").alias("n")).select(F.col("doc_id").alias("used_id"), F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    return docs.join(uses, docs.doc_id == uses.used_id).select(*[docs[c] for c in docs.columns])


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where the ids of each use of a document lie in the written token file.

    Ids are written once, however often the mix repeats a document.  Training
    reads the uses by epoch and turn, so each epoch has an order of its own
    and a document's uses lie apart.
    """
    once = docs.groupBy("doc_id", F.xxhash64("text")).agg(F.first("text").alias("text"), F.count("*").alias("uses"))
    used = token_file(spark, once, uses="uses").withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), "uses")))
    return used.select("doc_id", "epoch", F.xxhash64("epoch", "doc_id").alias("turn"), "start", "n_tokens", "ids_crc32")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark copies", drop_benchmark_copies),
    ("source mix", balance_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir))
    return docs
