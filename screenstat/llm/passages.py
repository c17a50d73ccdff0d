"""Remove passages that an earlier document has already.

Level-wise doubling: a window can only repeat if the shorter windows inside
it repeat.  So short windows are tested first, and only those found in
several documents are extended to twice their length, until the wanted
length is reached or no candidate is left.  At the first level one short
window (the one with the smallest fingerprint) stands for each wanted window,
which leaves about a quarter of all places to test.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.llm import exchange
from screenstat.llm import textarrays as ta

KEPT = "doc_id long, n_words long, n_removed long, kept_text string"
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


def window_lengths(words: int, shortest: int = 7) -> list[int]:
    """Window lengths of the levels, each at most twice the one before."""
    lengths = [words]
    while lengths[0] > shortest and lengths[0] > 1:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def remove_repeated_passages(documents: DataFrame, words: int = 13) -> DataFrame:
    """Each document without the words that lie in a window of ``words``
    consecutive words which also starts in a document with a smaller id.

    Windows are judged on the input, not on what is left; they never cross
    documents.  Returns doc_id, n_words, n_removed and kept_text, the kept
    words joined by single spaces.  A null or empty text has no words and an
    empty kept_text.  Texts shorter than a window are kept whole.  Rows
    without an id are left out; rows that share an id never remove each
    other's words.  Other columns are ignored.
    """
    lengths = window_lengths(words)
    first, buckets = lengths[1] if len(lengths) > 1 else words, exchange.bucket_count(documents.sparkSession)
    asked = exchange.text_rows(documents).mapInArrow(partial(_ask_samples, short=lengths[0], long=first, last=len(lengths) == 1, buckets=buckets), exchange.ASKED)
    answered = exchange.answers(asked, len(lengths) == 1, np.uint64)
    for level in range(1, len(lengths)):
        last = level == len(lengths) - 1
        work = partial(_extend, before=lengths[level - 1], length=lengths[level], sampled=level == 1, last=last, buckets=buckets)
        answered = exchange.answers(exchange.meeting(documents, answered, work, exchange.ASKED), last, np.uint64)
    return exchange.meeting(documents, answered, partial(_without, length=words), KEPT)


def _windows(batch: pa.RecordBatch, short: int, long: int):
    """Each long window's document, place and the smallest fingerprint of the
    short windows in it."""
    data, offsets = ta.text_bytes(batch.column("text"))
    starts, _, firsts = ta.word_spans(data, offsets)
    codes = ta.run_codes(data, starts)
    at = np.flatnonzero(ta.inside_one(firsts, long, len(codes)))
    docs = np.repeat(batch.column("doc_id").to_numpy(), np.diff(firsts))[at]
    return docs, at, ta.sliding(ta.window_codes(codes, short), long - short + 1, np.minimum)[at], codes


def _ask_samples(batches, short: int, long: int, last: bool, buckets: int):
    for batch in ta.pieces(batches, 16_000_000):
        docs, codes = [np.zeros(0, np.int64)], [np.zeros(0, ta.U64)]
        for piece in ta.pieces([batch]):
            of, _, least, _ = _windows(piece, short, long)
            new = np.ones(len(of), bool)
            new[1:] = (least[1:] != least[:-1]) | (of[1:] != of[:-1])
            docs.append(of[new])
            codes.append(least[new])
        yield exchange.ask(np.concatenate(docs), np.concatenate(codes), buckets, last, np.uint64)


def _extend(table: pa.Table, known: pa.Table, before: int, length: int, sampled: bool, last: bool, buckets: int) -> pa.Table:
    """Ask about the windows of this level whose shorter windows are shared."""
    known_docs, known_codes = exchange.unpacked(known, np.uint64)
    docs, codes = [np.zeros(0, np.int64)], [np.zeros(0, ta.U64)]
    for piece in ta.pieces(exchange.only(table, known_docs).to_batches()):
        of, at, least, words = _windows(piece, before, length)
        if sampled:
            alive = exchange.held(of, least, known_docs, known_codes)
        else:
            shorter = ta.window_codes(words, before)
            alive = exchange.held(of, shorter[at], known_docs, known_codes) & exchange.held(of, shorter[at + length - before], known_docs, known_codes)
        docs.append(of[alive])
        codes.append(ta.window_codes(words, length)[at[alive]])
    return pa.Table.from_batches([exchange.ask(np.concatenate(docs), np.concatenate(codes), buckets, last, np.uint64)])


def _without(table: pa.Table, known: pa.Table, length: int) -> pa.Table:
    known_docs, known_codes = exchange.unpacked(known, np.uint64)
    out = []
    for piece in ta.pieces(table.to_batches()):
        data, offsets = ta.text_bytes(piece.column("text"))
        starts, ends, firsts = ta.word_spans(data, offsets)
        ids = piece.column("doc_id").to_numpy()
        gone = np.zeros(len(starts), bool)
        if len(known_docs):
            at = np.flatnonzero(ta.inside_one(firsts, length, len(starts)))
            codes = ta.window_codes(ta.run_codes(data, starts), length)[at]
            hit = exchange.held(np.repeat(ids, np.diff(firsts))[at], codes, known_docs, known_codes)
            gone = ta.covered(at[hit], length, len(starts))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[firsts])
        out.append(pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.diff(firsts)), pa.array(removed), _joined(data, starts, ends, firsts, ~gone)], schema=_KEPT))
    return pa.Table.from_batches(out, _KEPT)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by single spaces."""
    doc = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[kept]
    starts, ends = starts[kept], ends[kept]
    more = np.zeros(len(doc), np.int64)  # 1 where another kept word of the same document follows
    more[:-1] = doc[1:] == doc[:-1]
    text = data.copy()
    text[ends[more > 0]] = 0x20  # white space follows every word but the last of a document
    sizes = np.bincount(doc, ends - starts + more, len(firsts) - 1).astype(np.int64)
    text = text[ta.covered(starts, ends - starts + more, len(data))]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(firsts) - 1, pa.py_buffer(offsets), pa.py_buffer(text))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in 13-word passages that an earlier
    document has, and a digest of the words that stay."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
