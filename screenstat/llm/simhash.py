"""Near-duplicate documents by SimHash fingerprints, compared in bit slices.

Equal fingerprints are one class from the start.  Fingerprints that differ in
few bits agree in most of a few bit ranges, so each is filed once under every
choice of ranges that may agree; the number of ranges grows with the table and
no link is missed.  Files hold their fingerprints as bit planes: one machine
word has the same bit of 64 fingerprints.  A fingerprint is compared with 64
others at a time: planes that differ are added to a bitwise counter, and the
words in which every counter has passed the radius are given up.  A file that
is too large for one task is compared in pairs of its parts.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.llm import exchange
from screenstat.llm import textarrays as ta
from screenstat.llm.components import connected_components
from screenstat.session import checkpointed

U64 = np.uint64
BITS = 64
FILE_ROWS = 64  # fingerprints that share a file if all were spread evenly
PART_ROWS = 8192  # larger files are split into parts of about this size
PAIRS_AT_ONCE = 1 << 15  # comparisons of one fingerprint with 64 others, held in memory together
_SIGNED = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def simhash_groups(documents: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits.

    A fingerprint bit is 1 if it is set in over half the XXH64 hashes (seed
    42) of the document's runs of ``words`` consecutive words in lower case
    (A-Z only), repeats included; a shorter document's whole text is one run.
    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable by links.  Documents without words (null or empty text)
    have the fingerprint zero and link like any other.  Rows without an id
    are left out; rows that repeat an id keep a row each.  Other columns are
    ignored.
    """
    signed = checkpointed(exchange.text_rows(documents).mapInArrow(partial(_fingerprints, words=words), "doc_id long, fingerprint long"))
    classes = checkpointed(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    found = connected_components(near_fingerprints(classes, radius))
    grouped = classes.join(found.groupBy("node").agg(F.min("component").alias("component")), F.col("doc_id") == F.col("node"), "left")
    grouped = grouped.select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return signed.join(grouped, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _fingerprints(batches, words: int):
    for piece in ta.pieces(batches):
        hashes, firsts = shingle_hashes(piece.column("text"), words)
        yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), pa.array(majority_bits(hashes, firsts).view(np.int64))], schema=_SIGNED)


def shingle_hashes(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of the texts, and each text's first one (one
    more than there are texts)."""
    from xxhash import xxh64_intdigest

    data, offsets = ta.text_bytes(column)
    starts, ends, firsts = ta.word_spans(data, offsets)
    # All words, each followed by one space, so that a shingle is a slice.
    lengths = ends - starts
    spaced = np.full(int(lengths.sum()) + len(starts), 0x20, np.uint8)
    spaced[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(starts)), lengths)] = ta.LOWER[data[~ta.IS_SPACE[data]]]
    stops = np.cumsum(lengths + 1) - 1
    per_text = np.diff(firsts)
    width = np.minimum(per_text, words)
    counts = np.where(per_text > 0, per_text - width + 1, 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(begin[-1]) + np.repeat(firsts[:-1] - begin[:-1], counts)
    last = at + np.repeat(width, counts) - 1
    text = memoryview(spaced.tobytes())
    slices = zip((stops - lengths)[at].tolist(), stops[last].tolist())
    return np.fromiter((xxh64_intdigest(text[a:b], 42) for a, b in slices), U64, len(at)), begin


def majority_bits(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits that are set in over half of them."""
    sizes = np.diff(firsts)
    # Eight bits are counted in one word, a byte each, which holds up to 255 hashes.
    steps = -(-sizes // 255)
    step_first = np.concatenate([[0], np.cumsum(steps)])
    starts = np.repeat(firsts[:-1], steps) + 255 * (np.arange(step_first[-1]) - np.repeat(step_first[:-1], steps))
    out = np.zeros(len(sizes), U64)
    some = np.flatnonzero(sizes)
    if not len(some):
        return out
    for bit in range(8):
        counted = np.add.reduceat((hashes >> U64(bit)) & U64(0x0101010101010101), starts)
        ones = np.add.reduceat(counted.astype("<u8").view(np.uint8).reshape(-1, 8), step_first[:-1][some], axis=0, dtype=np.int64)
        for byte in range(8):
            out[some] |= (2 * ones[:, byte] > sizes[some]).astype(U64) << U64(8 * byte + bit)
    return out


def agreeing_masks(rows: int, radius: int) -> list[int]:
    """Bit masks of which two fingerprints within the radius share at least one.

    Of radius + k bit ranges at least k have no differing bit.  The smallest k
    is taken whose masks spread ``rows`` fingerprints into small files.
    """
    for k in range(1, BITS - radius + 1):
        edges = [i * BITS // (radius + k) for i in range(radius + k + 1)]
        ranges = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:])]
        masks = [sum(chosen) for chosen in combinations(ranges, k)]
        if rows <= FILE_ROWS << min(mask.bit_count() for mask in masks):
            break
    return masks


def near_fingerprints(classes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all of ``classes`` (distinct fingerprint, and
    a doc_id) which chains of fingerprints within the radius connect."""
    masks = agreeing_masks(classes.count(), radius)
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    filed = classes.select("doc_id", "fingerprint", F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("key")) for i, m in enumerate(signed)])).alias("file"))
    filed = filed.select("doc_id", "fingerprint", "file.mask", "file.key")
    large = filed.groupBy("mask", "key").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")).where("parts > 1")
    # Each part of a large file meets itself and every other part; side tells the two apart.
    own = F.expr("cast(pmod(xxhash64(fingerprint), parts) as int)")
    tiled = filed.join(large, ["mask", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiled = tiled.select("doc_id", "fingerprint", F.xxhash64("mask", "key", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"))
    return tiled.repartition("tile").sortWithinPartitions("tile", "side").mapInArrow(partial(_links, radius=radius), "a long, b long").distinct()


def _links(batches, radius: int):
    """Links within each tile; the last tile of a batch waits for its other rows."""
    rest = None
    for batch in batches:
        columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("tile", "side", "doc_id", "fingerprint")]
        rest = columns if rest is None else [np.concatenate(pair) for pair in zip(rest, columns)]
        whole = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0
        if whole:
            yield _linked(*[column[:whole] for column in rest], radius)
            rest = [column[whole:] for column in rest]
    if rest is not None and len(rest[0]):
        yield _linked(*rest, radius)


def _linked(tile: np.ndarray, side: np.ndarray, ids: np.ndarray, fingerprints: np.ndarray, radius: int) -> pa.RecordBatch:
    # Rows of side 0 meet the later rows of their tile, those of side 1 all rows of side 2.
    place = np.arange(len(tile))
    stop = np.searchsorted(tile, tile, "right")
    second = np.concatenate([[0], np.cumsum(side == 1)])
    start = np.where(side == 0, place + 1, np.where(side == 1, place + second[stop] - second[place], stop))
    root = trees(fingerprints.view(U64), start, stop, radius)
    a = np.flatnonzero(root != place)
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[root[a]])], schema=_LINKS)


def trees(fingerprints: np.ndarray, start: np.ndarray, stop: np.ndarray, radius: int) -> np.ndarray:
    """Compare each fingerprint with those from ``start`` to before ``stop``,
    and return for each one the first of those it is connected with."""
    n = len(fingerprints)
    bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = np.concatenate([bits, np.zeros((-n % 64, BITS), np.uint8)])
    planes = np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view("<u8")
    root = np.arange(n)
    words = np.where(stop > start, (stop - 1) // 64 - start // 64 + 1, 0)
    ends = np.cumsum(words)
    for a in range(0, int(ends[-1]) if n else 0, PAIRS_AT_ONCE):
        turn = np.arange(a, min(a + PAIRS_AT_ONCE, int(ends[-1])))
        query = np.searchsorted(ends, turn, "right")
        word = start[query] // 64 + turn - (ends - words)[query]
        low, high = np.maximum(start[query] - 64 * word, 0), np.minimum(stop[query] - 64 * word, 64)
        lanes = (U64(2**64 - 1) >> (64 - (high - low)).astype(U64)) << low.astype(U64)
        query, word, near = within(fingerprints, planes, query, word, lanes, radius)
        hit, lane = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        _unite(root, query[hit], 64 * word[hit] + lane)
    return root


def within(fingerprints: np.ndarray, planes: np.ndarray, query: np.ndarray, word: np.ndarray, lanes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of fingerprint and word that have a fingerprint within the
    radius among the given lanes, and a bit for each of those."""
    size = radius.bit_length()
    # Counters start so high that they run over when a distance passes the radius.
    spare = (1 << size) - 1 - radius
    count = [np.full(len(query), 2**64 - 1 if spare >> i & 1 else 0, U64) for i in range(size)]
    near, own = lanes, fingerprints[query]
    for bit in range(BITS):
        carry = planes[bit][word] ^ (U64(0) - ((own >> U64(bit)) & U64(1)))
        for i in range(size):
            count[i], carry = count[i] ^ carry, count[i] & carry
        near = near & ~carry
        if bit % 8 == 7:
            left = np.flatnonzero(near)
            query, word, near, own, count = query[left], word[left], near[left], own[left], [c[left] for c in count]
    return query, word, near


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each a and b; a tree's root is its first member."""
    while len(a):
        a, b = root[a], root[b]
        differ = a != b
        a, b = a[differ], b[differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root[:] = up


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint of three-word runs, and its group of
    documents whose fingerprints differ in three bits or fewer."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
