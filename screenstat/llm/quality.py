"""Quality rules judged by host.

A single broken rule says little about a page: a list of prices is full of
symbols.  It says more when most of its host breaks the same rule.  So rule
failures are counted for each host, the rates are shrunk towards the average
of all hosts (a host of two pages can't be judged by them alone), and the rate
moves the limit for the host's documents: one far beyond a rule goes on any
host, a borderline one only where the host breaks the rule as a habit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.llm import textarrays as ta
from screenstat.session import checkpointed

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each rule's condition for being {x} times beyond its limit; at 1 the rule is broken.
RULES = {
    "symbols": "10 * n_symbols > {x} * n_words",
    "word_length": "{x} * word_chars < 3 * n_words or spaced_chars > {x} * 15 * n_words",
    "repeated_lines": "10 * n_dup_lines > {x} * n_words",
    "repeated_words": "100 * n_repeat_words > {x} * 10 * n_words",
    "few_words": "{x} * n_words < 20",
}
HOST_SLICES = 64
BASE_RULE = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_CHARACTER = ~ta.IS_SPACE & (np.arange(256) & 0xC0 != 0x80)  # the first byte of a code point in a word
# Chinese, Japanese or Thai have no spaces between words, so their characters (three
# bytes or more) don't make a word too long.
_IS_SPACED = _IS_CHARACTER & (np.arange(256) < 0xE0)
_LINE_CODES = np.where(np.arange(256) == 10, np.uint64(0), ta.BYTE_CODES)


def judge_quality(documents: DataFrame, most_failing: float = 0.5, far: float = 3.0) -> DataFrame:
    """Each document's text counts and whether it is kept.

    base_failed marks documents too short or too repetitive on their own.  Of
    the others, kept is false for those too far beyond one of ``RULES``: at a
    host that never breaks the rule, ``far`` times its limit; the more of the
    host's documents break it, the less, down to the limit itself where their
    share is ``most_failing``.  Shares are shrunk by a beta prior fitted to all
    hosts.  The host is the host name in ``source``, or all of it where it is
    no URL; documents without a source count as one host.  Null and empty texts
    have zero counts and fail.  Rows without an id are left out, repeated rows
    count each.  Returns doc_id, the counts, base_failed, kept and host.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("source").cast("string"), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1)), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), host.alias("host"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    counted = rows.mapInArrow(_count, "doc_id long, host string, " + ", ".join(f"{c} long" for c in (*COUNTS, "spaced_chars")))
    counted = checkpointed(counted.withColumns({f"breaks_{name}": F.expr(rule.format(x=1)) for name, rule in RULES.items()}))
    # One host may have a large part of all documents, so they meet its limits in several slices.
    counted = counted.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(HOST_SLICES)).cast("int"))
    judged = counted.join(host_limits(counted, most_failing, far), ["host", "part"], "left").withColumn("base_failed", F.expr(BASE_RULE))
    beyond = " or ".join(f"({rule.format(x=f'limit_{name}')})" for name, rule in RULES.items())
    return judged.select("doc_id", *COUNTS, "base_failed", F.expr(f"not base_failed and not coalesce({beyond}, false)").alias("kept"), "host")


def host_limits(counted: DataFrame, most_failing: float, far: float) -> DataFrame:
    """For each host and rule, how many times beyond the rule a document may be.

    Has a row for each slice (``part``) in which the host's documents break a rule.
    """
    broken = F.expr(" or ".join(f"breaks_{name}" for name in RULES))
    hosts = counted.groupBy("host").agg(F.count("*").alias("docs"), F.collect_set(F.when(broken, F.col("part"))).alias("parts"), *(F.count_if(f"breaks_{name}").alias(name) for name in RULES))
    n = F.col("docs").cast("double")
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("docs"), F.sum(n * n).alias("squares"), *(x for name in RULES for x in (F.sum(name).alias(name), F.sum(F.col(name) * F.col(name) / n).alias(f"{name}_by_host")))).first()
    limits = []
    for name in RULES:
        mean = (sums[name] or 0) / (sums.docs or 1)
        weight = prior_weight(sums.hosts, sums.docs or 0.0, sums.squares or 0.0, sums[name] or 0, sums[f"{name}_by_host"] or 0.0)
        share = (F.col(name) + weight * mean) / (F.col("docs") + weight)
        limits.append((1 + (far - 1) * F.greatest(F.lit(0.0), 1 - share / max(most_failing, 1e-9))).alias(f"limit_{name}"))
    return hosts.select("host", F.explode("parts").alias("part"), *limits)


def prior_weight(hosts: int, docs: float, squares: float, failed: float, by_host: float, most: float = 1000.0) -> float:
    """How many documents of an average host each host's own are weighed against.

    The beta prior's weight follows from how much hosts differ beyond what
    chance gives hosts of their sizes.  ``squares`` sums docs**2 over hosts and
    ``by_host`` failed**2 / docs.  Where hosts are too small or too few to show
    a difference, the average host decides.
    """
    if hosts < 2 or docs <= hosts or not 0 < failed < docs:
        return most
    within = (failed - by_host) / (docs - hosts)
    between = ((by_host - failed**2 / docs) / (hosts - 1) - within) / ((docs - squares / docs) / (hosts - 1))
    return min(within / between, most) if between > 0 else most


def _count(batches):
    for piece in ta.pieces(batches):
        data, offsets = ta.text_bytes(piece.column("text"))
        starts, _, firsts = ta.word_spans(data, offsets)
        summed = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
        columns = [np.diff(firsts), summed(_IS_CHARACTER[data]), summed(_IS_SYMBOL[data]), _repeated_lines(data, offsets, starts), _repeated_words(data, starts, firsts), summed(_IS_SPACED[data])]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("host"), *map(pa.array, columns)], ["doc_id", "host", *COUNTS, "spaced_chars"])


def _keyed(docs: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ta.mixed(codes + docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Per document, its lines with a word that equal an earlier line."""
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    begins[1:] |= data == 10
    starts = np.flatnonzero(begins[:-1])
    has_word = np.diff(np.searchsorted(words, np.append(starts, len(data)))) > 0
    docs = np.searchsorted(offsets, starts, "right") - 1
    keys = _keyed(docs, ta.run_codes(data, starts, _LINE_CODES))[has_word]
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(docs[has_word][again], minlength=len(offsets) - 1)


def _repeated_words(data: np.ndarray, starts: np.ndarray, firsts: np.ndarray, length: int = 5) -> np.ndarray:
    """Per document, the words in windows of ``length`` words that it has twice or more."""
    at = np.flatnonzero(ta.inside_one(firsts, length, len(starts)))
    docs = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    keys = _keyed(docs[at], ta.window_codes(ta.run_codes(data, starts), length)[at])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return np.bincount(docs[ta.covered(at[twice], length, len(starts))], minlength=len(firsts) - 1)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
