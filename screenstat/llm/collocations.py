"""Word phrases that occur together more often than their parts explain.

Phrases are counted exactly: each task counts its own texts and sends sorted
streams of (phrase, count), cut by phrase so that a frequent word or pair
never gathers in one task.  The counts that pass are kept twice, in prefix
order (a phrase meets the phrase without its last word) and in suffix order (a
phrase meets the one without its first word).  Merge joins in lockstep over
both orders give the counts of every left and right part and of the longest
extensions; no table of phrases is held in memory.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenstat.llm import exchange
from screenstat.llm import textarrays as ta
from screenstat.session import checkpointed

U64 = np.uint64
STREAMS = "bucket int, n int, size long, stream binary"
_STREAMS = pa.schema([("bucket", pa.int32()), ("n", pa.int32()), ("size", pa.int64()), ("stream", pa.binary())])
_COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n_words", pa.int32()), ("n", pa.int64())])
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, swallowed: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words for each language.

    Texts are split at ``.,;:!?`` and line ends, and then into words; A-Z
    counts as lower case.  A phrase counts wherever its words follow each
    other, and is a candidate with ``least`` occurrences.  Cutting it in two
    gives the score 1,000,000 * a * a / (l * r), rounded down, from the counts
    of the phrase and both parts; the cut with the lowest score counts, the
    first of equal ones.  Candidates go when a longer candidate with at least
    ``swallowed`` percent of their occurrences contains them.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score, by score, then occurrences, then phrase.  A null language is
    ``und``, null and empty texts have no words, repeated rows count each.
    Rows without an id count as well.  Other columns are ignored.
    """
    counted = checkpointed(phrase_counts(documents, longest, least))
    none = F.expr("cast(array() as array<long>)")
    levels = [counted.where("n_words = 1").select("lang", "phrase", "n", none.alias("left"), none.alias("right"))]
    for size in range(2, longest + 1):
        shorter = levels[-1]
        phrases = counted.where(F.col("n_words") == size).select("lang", "phrase", "n", F.substring_index("phrase", " ", size - 1).alias("prefix"), F.substring_index("phrase", " ", 1 - size).alias("suffix"))
        # Counts of the parts before and after every cut, the first cut first.
        before = shorter.select("lang", F.col("phrase").alias("prefix"), F.concat("left", F.array("n")).alias("left"))
        after = shorter.select("lang", F.col("phrase").alias("suffix"), F.concat(F.array("n"), "right").alias("right"))
        levels.append(checkpointed(phrases.join(before.hint("merge"), ["lang", "prefix"]).join(after.hint("merge"), ["lang", "suffix"])))
    kept = levels[-1].select("lang", "phrase", "n", "left", "right")
    for own, longer in zip(levels[1:], levels[2:]):
        extended = longer.select("lang", F.col("prefix").alias("phrase"), "n").unionAll(longer.select("lang", F.col("suffix").alias("phrase"), "n"))
        most = extended.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
        own = own.join(most.hint("merge"), ["lang", "phrase"], "left").where(F.expr(f"most is null or 100 * most < {swallowed} * n"))
        kept = kept.unionAll(own.select("lang", "phrase", "n", "left", "right"))
    # Products may pass 64 bits; decimals hold them and div cuts off exactly.
    score = "1000000BD * cast(n as decimal(16)) * cast(n as decimal(16)) div (cast(x.left as decimal(19)) * cast(x.right as decimal(19)))"
    scored = kept.select("lang", "phrase", F.col("n").alias("a"), F.expr(f"array_min(transform(arrays_zip(left, right), (x, i) -> struct({score} as score, i, x.left as l, x.right as r)))").alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counted.where("n_words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_counts(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """Every phrase of up to ``longest`` words with ``least`` occurrences or
    more: lang, phrase, n_words and n.  Rows with n_words 0 add up to the
    words of each language."""
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    streams = texts.mapInArrow(partial(_count, longest=longest, buckets=exchange.bucket_count(documents.sparkSession)), STREAMS)
    return streams.groupBy("bucket").applyInArrow(lambda table: _merge(table, least), "lang string, phrase string, n_words int, n long")


def _count(batches, longest: int, buckets: int):
    codec = pa.Codec("zstd", 1)
    for piece in ta.pieces(batches, 4_000_000):
        langs, found = piece.column("lang"), []
        for lang in pc.unique(langs).to_pylist():
            for n, (phrases, codes, counts) in enumerate(counted_phrases(piece.filter(pc.equal(langs, lang)).column("text"), longest)):
                # Length and language go before the phrase, each with a tab, which no word can hold.
                found.append((pc.binary_join_element_wise(pa.scalar(f"{n}\t{lang}", pa.large_string()), phrases, pa.scalar("\t", pa.large_string())), codes, counts))
        if found:
            phrases = pa.concat_arrays([f[0] for f in found])
            codes, counts = (np.concatenate([f[i] for f in found]) for i in (1, 2))
            yield exchange.packed(list(_streams(phrases, (codes >> U64(40)).astype(np.int64) % buckets, counts, codec)), _STREAMS)


def counted_phrases(texts: pa.Array, longest: int):
    """For each length, the distinct phrases of the texts in prefix order, a
    code of each phrase that is the same in all texts, and their counts.
    Length 0 stands for the number of words."""
    data, offsets = ta.text_bytes(texts)
    data = ta.LOWER[data]
    inside = ~_ENDS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    yield pa.array([""], pa.large_string()), np.zeros(1, U64), np.array([len(starts)])
    if not len(starts):
        return
    # A word follows the one before it unless a piece or a text ends between them.
    text, stops = np.searchsorted(offsets, starts, "right"), np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])
    follows = np.append((text[1:] == text[:-1]) & (stops[starts[1:]] == stops[ends[:-1]]), False)
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(data[inside])).dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy()
    vocabulary, place = words.dictionary.take(pa.array(order)), np.argsort(order)
    word = place[words.indices.to_numpy()]
    phrases, ids, last = vocabulary, word, np.arange(len(word))
    codes = word_codes = ta.run_codes(*_parts(vocabulary), ta.BYTE_CODES)
    yield phrases, codes, np.bincount(ids)
    for _ in range(1, longest):
        ids, last = ids[follows[last]], last[follows[last]] + 1
        both, ids, counts = np.unique(ids * len(vocabulary) + word[last], return_inverse=True, return_counts=True)
        head, tail = np.divmod(both, len(vocabulary))
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(head)), vocabulary.take(pa.array(tail)), pa.scalar(" ", pa.large_string()))
        codes = ta.mixed(codes[head] * U64(0x9E3779B97F4A7C15) + word_codes[tail])
        yield phrases, codes, counts


def _parts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The strings' bytes end to end, and where each starts."""
    data, offsets = ta.text_bytes(strings)
    return data, offsets[:-1]


def _streams(phrases: pa.Array, bucket: np.ndarray, counts: np.ndarray, codec: pa.Codec):
    """For each bucket, its phrases in the given order with their lengths and counts."""
    order = np.argsort(bucket, kind="stable")
    bucket, counts = bucket[order], counts[order].astype("<i8")
    data, offsets = ta.text_bytes(phrases.take(pa.array(order)))
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(bucket)]):
        stream = counts[a:b].tobytes() + np.diff(offsets[a : b + 1]).astype("<i8").tobytes() + data[offsets[a] : offsets[b]].tobytes()
        yield int(bucket[a]), b - a, len(stream), codec.compress(stream, asbytes=True)


def _merge(table: pa.Table, least: int) -> pa.Table:
    """One row for each phrase of a bucket's streams, if it is frequent."""
    phrases, counts = [], []
    for n, size, stream in zip(*(table.column(c).to_pylist() for c in ("n", "size", "stream"))):
        stream = np.frombuffer(pa.decompress(stream, size, "zstd"), np.uint8)
        counts.append(stream[: 8 * n].view("<i8"))
        offsets = np.concatenate([[0], np.cumsum(stream[8 * n : 16 * n].view("<i8"))])
        phrases.append(pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(stream[16 * n :])))
    merged = pa.concat_arrays(phrases).dictionary_encode()
    total = np.bincount(merged.indices.to_numpy(), np.concatenate(counts)).astype(np.int64)  # exact up to 2**53
    stays = pc.or_(pa.array(total >= least), pc.starts_with(merged.dictionary, "0\t"))
    named = pc.extract_regex(merged.dictionary.filter(stays), r"(?s)^(?P<n_words>\d+)\t(?P<lang>.*)\t(?P<phrase>[^\t]*)$")
    n_words, lang, phrase = named.flatten()
    return pa.Table.from_arrays([lang.cast(pa.string()), phrase.cast(pa.string()), n_words.cast(pa.int32()), pa.array(total).filter(stays)], schema=_COUNTED)


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words for each language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
