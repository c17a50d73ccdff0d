"""Remove long strings of bytes that occur more than once in a corpus.

A depth-limited radix sort of suffixes: suffixes are ordered only through
their first ``length`` bytes, most significant digit first.  After each pass,
suffixes alone in their group drop out; those left after the last pass are
exactly the starts of repeated strings.

Suffixes are first dealt into buckets by a digit that any repeat shares: the
smallest fingerprint of the short strings within the first ``length`` bytes.
Neighbouring suffixes mostly have the same one, so they travel as one fragment
of text; buckets whose digit occurs once are dropped before any text moves.
Equal fragments are settled where they are and send a single witness, so a
text copied any number of times costs one fragment for each batch.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.llm import exchange
from screenstat.llm import textarrays as ta

SHORT = 48  # bytes of the strings whose smallest fingerprint is the first digit
RUN_BITS = 12  # a fragment holds at most 2**12 - 1 suffixes
STRETCH = 500_000  # bytes worked on at once; each takes some 50 bytes of memory meanwhile
FRAGMENTS = "bucket int, known boolean, docs binary, codes binary, text binary"
_FRAGMENTS = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("docs", pa.binary()), ("codes", pa.binary()), ("text", pa.binary())])
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def remove_repeated_strings(documents: DataFrame, length: int = 400) -> DataFrame:
    """Each document without the bytes covered by a string of ``length``
    bytes that also starts anywhere else, in the same document or another.

    Texts count as UTF-8 bytes; strings never cross documents, may overlap,
    and are judged on the input, not on what is left.  Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept, the remaining
    bytes end to end, which need not be valid UTF-8.  Null and empty texts
    have no bytes; texts shorter than ``length`` stay whole.  Rows without an
    id are left out; rows that share an id must have the same text.  Other
    columns are ignored.
    """
    short, buckets = min(SHORT, length), exchange.bucket_count(documents.sparkSession)
    asked = exchange.text_rows(documents).mapInArrow(partial(_first_digits, short=short, length=length, buckets=buckets), exchange.ASKED)
    shared = exchange.answers(asked, False, np.uint64)
    fragments = exchange.meeting(documents, shared, partial(_fragments, short=short, length=length, buckets=buckets), FRAGMENTS)
    repeated = fragments.groupBy("bucket").applyInArrow(lambda table: _sorted_fragments(table, length, buckets), exchange.ANSWERED)
    return exchange.meeting(documents, repeated, partial(_without, length=length), KEPT)


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, length: int, passes: int = 4) -> np.ndarray:
    """Those of ``starts`` whose next ``length`` bytes also follow another start.

    Each pass sorts the suffixes still in question by their next digit within
    the groups of the pass before.  A digit is a quarter of the length, read
    as one 64-bit fingerprint.
    """
    width = -(-length // passes)
    digits = _digits(data, width)
    group = np.zeros(len(starts), np.int64)
    for i in range(passes):
        digit = digits[starts + min(i * width, length - width)]
        order = np.lexsort((digit, group)) if i else np.argsort(digit)
        digit, group, starts = digit[order], group[order], starts[order]
        new = np.ones(len(starts), bool)
        new[1:] = (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new)
        several = np.bincount(group)[group] > 1
        group, starts = group[several], starts[several]
    return starts


def _digits(data: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint of every run of ``width`` bytes, worked out a stretch at a time."""
    digits = np.empty(max(len(data) - width + 1, 0), ta.U64)
    for a in range(0, len(digits), STRETCH):
        digits[a : a + STRETCH] = ta.window_codes(ta.BYTE_CODES[data[a : a + STRETCH + width - 1]], width)
    return digits


def _least(data: np.ndarray, offsets: np.ndarray, short: int, length: int):
    """First digit of each suffix (0 where fewer than ``length`` bytes are
    left), and the fingerprints it is chosen from."""
    codes = ta.window_codes(ta.BYTE_CODES[data], short) | ta.U64(1)
    least = ta.sliding(codes, length - short + 1, np.minimum)
    return np.where(ta.inside_one(offsets, length, len(data)), least, ta.U64(0)), codes


def _first_digits(batches, short: int, length: int, buckets: int):
    """Ask for every place whose fingerprint is the first digit of a suffix."""
    around = length - short
    for batch in ta.pieces(batches, 32_000_000):
        docs, found = [np.zeros(0, np.int64)], [np.zeros(0, ta.U64)]
        for piece in ta.pieces([batch], STRETCH):
            data, offsets = ta.text_bytes(piece.column("text"))
            least, codes = _least(data, offsets, short, length)
            if len(least):
                most = ta.sliding(np.pad(least, around), around + 1, np.maximum)
                at = np.flatnonzero(codes == most)
                docs.append(piece.column("doc_id").to_numpy()[np.searchsorted(offsets, at, "right") - 1])
                found.append(codes[at])
        yield exchange.ask(np.concatenate(docs), np.concatenate(found), buckets, False, np.uint64)


def _fragments(table: pa.Table, known: pa.Table, short: int, length: int, buckets: int) -> pa.Table:
    """The stretches of text whose suffixes share their first digit with others."""
    known_docs, known_codes = exchange.unpacked(known, np.uint64)
    parts = []
    for piece in ta.pieces(exchange.only(table, known_docs).to_batches(), STRETCH):
        data, offsets = ta.text_bytes(piece.column("text"))
        least, _ = _least(data, offsets, short, length)
        if not len(least):
            continue
        new = np.ones(len(least), bool)
        new[1:] = least[1:] != least[:-1]
        new[offsets[:-1][offsets[:-1] < len(least)]] = True
        starts = np.flatnonzero(new)
        counts = np.diff(starts, append=len(least))
        doc = np.searchsorted(offsets, starts, "right") - 1
        ids = piece.column("doc_id").to_numpy()
        held = (least[starts] > 0) & exchange.held(ids[doc], least[starts], known_docs, known_codes)
        text, most = data.tobytes(), (1 << RUN_BITS) - 1
        for start, count, d in zip(starts[held].tolist(), counts[held].tolist(), doc[held].tolist()):
            bucket = int(least[start] >> ta.U64(40)) % buckets
            for a in range(start, start + count, most):
                n = min(most, start + count - a)
                parts.append((bucket, int(ids[d]), (a - int(offsets[d])) << RUN_BITS | n, text[a : a + n + length - 1]))
    witness, repeated = _told_apart(parts)
    rows = []
    by_bucket: dict[int, list] = {}
    for part in witness:
        by_bucket.setdefault(part[0], []).append(part)
    for bucket, own in by_bucket.items():
        rows.append((bucket, False, np.array([p[1] for p in own], np.int64).tobytes(), np.array([p[2] for p in own], np.int64).tobytes(), b"".join(p[3] for p in own)))
    docs, codes = np.array([p[1] for p in repeated], np.int64), np.array([p[2] for p in repeated], np.int64)
    rows += [(home, True, d, c, b"") for home, d, c in exchange.packed_by(exchange.home_of(docs, buckets), docs, codes)]
    return pa.Table.from_batches([exchange.packed(rows, _FRAGMENTS)])


def _told_apart(parts: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """One fragment of each text, and all fragments whose text occurs twice or more."""
    first: dict[bytes, tuple] = {}
    twice: set[bytes] = set()
    for part in parts:
        if first.setdefault(part[3], part) is not part:
            twice.add(part[3])
    return list(first.values()), [p for p in parts if p[3] in twice] if twice else []


def _sorted_fragments(table: pa.Table, length: int, buckets: int) -> pa.Table:
    """The repeated suffixes of a bucket, as runs."""
    known = table.column("known").to_pylist()
    docs, codes, parts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
    for is_known, d, c, text in zip(known, *(table.column(x).to_pylist() for x in ("docs", "codes", "text"))):
        if is_known:
            docs.append(np.cumsum(np.frombuffer(d, np.int64)))
            codes.append(np.frombuffer(c, np.int64))
            continue
        at = 0
        for doc, code in zip(np.frombuffer(d, np.int64).tolist(), np.frombuffer(c, np.int64).tolist()):
            size = (code & ((1 << RUN_BITS) - 1)) + length - 1
            parts.append((0, doc, code, text[at : at + size]))
            at += size
    parts, repeated = _told_apart(parts)
    docs.append(np.array([p[1] for p in repeated], np.int64))
    codes.append(np.array([p[2] for p in repeated], np.int64))
    if parts:
        data = np.frombuffer(b"".join(p[3] for p in parts), np.uint8)
        code = np.array([p[2] for p in parts], np.int64)
        counts = code & ((1 << RUN_BITS) - 1)
        begin = np.cumsum(counts + length - 1) - counts - length + 1
        first = np.cumsum(counts) - counts
        starts = np.arange(counts.sum()) + np.repeat(begin - first, counts)
        found = np.sort(repeated_suffixes(data, starts, length))
        # Neighbouring starts of one fragment become one run; fragments lie more than a start apart.
        edge = np.flatnonzero(np.diff(found, prepend=-2) != 1)
        part = np.searchsorted(begin, found[edge], "right") - 1
        docs.append(np.array([p[1] for p in parts], np.int64)[part])
        codes.append((code[part] >> RUN_BITS) + found[edge] - begin[part] << RUN_BITS | np.diff(edge, append=len(found)))
    docs, codes = np.concatenate(docs), np.concatenate(codes)
    return pa.Table.from_batches([exchange.packed(list(exchange.packed_by(exchange.home_of(docs, buckets), docs, codes)), exchange.HOME_ROWS)])


def _without(table: pa.Table, known: pa.Table, length: int) -> pa.Table:
    known_docs, runs = exchange.unpacked(known, np.int64)
    order = np.argsort(known_docs, kind="stable")
    known_docs, runs = known_docs[order], runs[order]
    out = []
    for piece in ta.pieces(table.to_batches(), STRETCH):
        data, offsets = ta.text_bytes(piece.column("text"))
        ids, sizes = piece.column("doc_id").to_numpy(), np.diff(offsets)
        low, high = np.searchsorted(known_docs, ids), np.searchsorted(known_docs, ids, "right")
        doc = np.repeat(np.arange(len(ids)), high - low)
        own = runs[np.arange(len(doc)) + np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low)]
        start = np.minimum(own >> RUN_BITS, sizes[doc])
        size = np.minimum((own & ((1 << RUN_BITS) - 1)) + length - 1, sizes[doc] - start)
        gone = ta.covered(offsets[doc] + start, size, len(data))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[offsets[:-1][sizes > 0]] = gone[offsets[:-1][sizes > 0]]
        summed = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
        removed = summed(gone)
        kept = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes - removed)]).astype(np.int32)), pa.py_buffer(data[~gone])])
        out.append(pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sizes), pa.array(removed), pa.array(summed(begins)), kept], schema=_KEPT))
    return pa.Table.from_batches(out, _KEPT)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes lie in 400-byte strings that occur
    elsewhere, in how many runs, and a digest of the bytes that stay."""
    kept = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
