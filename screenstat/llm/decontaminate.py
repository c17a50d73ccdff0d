"""Find documents that contain benchmark items, in order or rearranged.

Greedy string tiling: a document and an item that share a short run of words
(a seed) are compared by repeatedly taking their longest common run of words
that no earlier run has used.  The share of the item's words covered by such
tiles doesn't depend on the order of its passages, so shuffled copies are
caught too.  Runs are found by Karp-Rabin fingerprints of all windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.llm import exchange
from screenstat.llm import textarrays as ta

FOUND = "doc_id long, item_id long, n_words long, n_covered long, n_tiles long"
_FOUND = pa.schema([(x.split()[0], pa.int64()) for x in FOUND.split(", ")])
# Words are compared in lower case and without punctuation marks.
_MARKS = np.isin(np.arange(256), list(b".,:;!?\"'()[]"))
_CODES = np.where(ta.IS_SPACE | _MARKS, np.uint64(0), ta.BYTE_CODES)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, percent: int = 60, shortest: int = 5, block_bytes: int = 16_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item of which it covers at least
    ``percent`` of the words by common runs of ``shortest`` words or more.

    Returns doc_id, item_id, n_words (of the item), n_covered and n_tiles.
    Items are sent to the tasks in blocks of at most ``block_bytes`` of text
    (a longer item alone), each compared with all documents, so neither table
    needs to fit in one place.  Items with fewer words than ``shortest`` can't
    match; null and empty texts match nothing.  Rows without an id are left
    out; rows that repeat an id each count.  Other columns are ignored.
    """
    rows, found = exchange.text_rows(documents), None
    for block in _blocks(benchmark, block_bytes):
        pairs = rows.mapInArrow(partial(_matches, items=_Items(block, shortest), percent=percent), FOUND)
        found = pairs if found is None else found.unionAll(pairs)
    return documents.sparkSession.createDataFrame([], FOUND) if found is None else found


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    for item, text in items.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ta.text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    starts, _, firsts = ta.word_spans(data, offsets)
    return ta.run_codes(data, starts, _CODES), firsts


class _Items:
    """Benchmark items with an index from their seeds to the items."""

    def __init__(self, block: list[tuple[int, str]], shortest: int) -> None:
        codes, firsts = _words(pa.array([text for _, text in block]))
        self.ids, self.shortest = [item for item, _ in block], shortest
        self.words = [codes[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
        at = np.flatnonzero(ta.inside_one(firsts, shortest, len(codes)))
        seeds, owners = ta.window_codes(codes, shortest)[at], np.searchsorted(firsts, at, "right") - 1
        order = np.lexsort((owners, seeds))
        seeds, owners = seeds[order], owners[order]
        # A seed counts once for each item, however often the item repeats it.
        new = np.ones(len(seeds), bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (owners[1:] != owners[:-1])
        self.seeds, self.owners = seeds[new], owners[new]


def _matches(batches, items: _Items, percent: int):
    for piece in ta.pieces(batches):
        codes, firsts = _words(piece.column("text"))
        at = np.flatnonzero(ta.inside_one(firsts, items.shortest, len(codes)))
        if not len(at) or not len(items.seeds):
            continue
        windows = ta.window_codes(codes, items.shortest)[at]
        low = np.searchsorted(items.seeds, windows)
        hits = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == windows)
        high = np.searchsorted(items.seeds, windows[hits], "right")
        docs, pairs = np.searchsorted(firsts, at[hits], "right") - 1, {}
        for place, doc, a, b in zip(at[hits].tolist(), docs.tolist(), low[hits].tolist(), high.tolist()):
            for owner in items.owners[a:b].tolist():
                pairs.setdefault((doc, owner), []).append(place)
        rows, ids = [], piece.column("doc_id").to_pylist()
        for (doc, owner), places in pairs.items():
            item = items.words[owner]
            if len(places) * items.shortest * 100 < percent * len(item):
                continue  # even apart from each other, these seeds can't cover enough
            tiles = greedy_tiles(item, codes[firsts[doc] : firsts[doc + 1]], [p - int(firsts[doc]) for p in places], items.shortest)
            covered = sum(size for _, _, size in tiles)
            if covered * 100 >= percent * len(item):
                rows.append((ids[doc], items.ids[owner], len(item), covered, len(tiles)))
        yield exchange.packed(rows, _FOUND)


def greedy_tiles(item: np.ndarray, text: np.ndarray, places: list[int], shortest: int) -> list[tuple[int, int, int]]:
    """Common runs (start in the item, start in the text, length), longest
    first, none sharing a word with another.  ``places`` are the starts of the
    text's windows of ``shortest`` words that the item has too.

    Each pass finds the greatest length at which free runs agree by
    fingerprints of all windows, so memory grows with the words and not with
    the pairs of equal windows, however often a word repeats.
    """
    # Common runs lie within those windows, so only their words are compared.
    at = np.flatnonzero(ta.covered(np.array(places, np.int64), shortest, len(text)))
    words, tiles = text[at], []
    item_free, text_free, whole = np.ones(len(item), bool), np.ones(len(words), bool), np.diff(at, prepend=-2) == 1
    limit = min(len(item), len(words))
    while (size := _greatest(item, words, item_free, text_free, whole, shortest, limit)) >= shortest:
        (ours, codes), (theirs, found) = _free_windows(item, item_free, None, size), _free_windows(words, text_free, whole, size)
        order = np.argsort(found, kind="stable")
        theirs, found = theirs[order], found[order]
        low, high = np.searchsorted(found, codes), np.searchsorted(found, codes, "right")
        tried: dict[int, int] = {}  # text windows that were used up, for each fingerprint
        end = 0
        for i, a, b in zip(ours[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
            if i < end:
                continue
            k = tried.get(a, a)
            while k < b and not text_free[theirs[k] : theirs[k] + size].all():
                k += 1
            tried[a] = k
            if k < b:
                j, end = int(theirs[k]), i + size
                item_free[i:end] = text_free[j : j + size] = False
                tiles.append((i, int(at[j]), size))
        limit = size - 1
    return tiles


def _free_windows(words: np.ndarray, free: np.ndarray, whole: np.ndarray | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of the runs of ``size`` words that are free and,
    with ``whole``, follow each other in the text."""
    used = np.concatenate([[0], np.cumsum(~free)])
    fit = used[size:] == used[:-size]
    if whole is not None:
        gaps = np.concatenate([[0], np.cumsum(~whole)])
        fit &= gaps[size:] == gaps[1 : len(gaps) - size + 1]
    starts = np.flatnonzero(fit)
    return starts, ta.window_codes(words, size)[starts]


def _greatest(item: np.ndarray, text: np.ndarray, item_free: np.ndarray, text_free: np.ndarray, whole: np.ndarray, shortest: int, limit: int) -> int:
    """The greatest length up to ``limit`` of a free run that both have; less
    than ``shortest`` if there is none.  Where a length has one, so has every
    smaller length."""
    low, high = shortest - 1, limit
    while low < high:
        size = (low + high + 1) // 2
        ours, theirs = _free_windows(item, item_free, None, size)[1], _free_windows(text, text_free, whole, size)[1]
        if len(ours) and len(theirs) and np.isin(ours, theirs).any():
            low = size
        else:
            high = size - 1
    return low


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and how much of
    each is covered."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
