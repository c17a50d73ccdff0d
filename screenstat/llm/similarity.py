"""Near-duplicate documents: an exact n-gram Jaccard join.

Documents with equal shingle sets are joined first and go on as one.  MinHash
keys then bring together all sets that may be similar enough (see
``band_shape`` for the odds of a miss), and connected keys form clusters.
Within a cluster, sets are compared in tiles: blocks of similar size, so that
a tile's memory is bounded and sets of too different sizes never meet.  In a
tile, hashed bitmaps bound each overlap from above by counting bits, and only
pairs that pass are intersected exactly.  Components need no more than a
spanning tree, so a set is compared until its first link and never emitted in
all its pairs.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.llm import exchange
from screenstat.llm import textarrays as ta
from screenstat.llm.components import connected_components
from screenstat.session import checkpointed

SIGNATURES = "doc_id long, n_shingles long, set_id binary, keys array<long>"
_SIGNATURES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("keys", pa.list_(pa.int64()))])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
BANDS = 32
TILE_SHINGLES = 1_000_000  # shingles in one block of a tile


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent``.

    A document's set holds its distinct runs of ``words`` consecutive words in
    lower case (A-Z only); a shorter document's whole text is one shingle.
    Two documents link when 100 * intersection >= percent * union.  Returns
    doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links.  Documents without words (null or empty text) have no shingles and
    link with nothing.  Rows without an id are left out; rows that repeat an
    id share its component.  Other columns are ignored.
    """
    signed = checkpointed(exchange.text_rows(documents).mapInArrow(partial(_signatures, words=words, rows=band_shape(percent)), SIGNATURES))
    sets = checkpointed(signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")))
    keyed = sets.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    clusters = connected_components(keyed.join(shared, "key").select(F.col("doc_id").alias("a"), "b"))
    tiles = _tiles(sets.join(clusters, sets.doc_id == clusters.node).select("doc_id", "n_shingles", "component"), percent)
    tiled = exchange.text_rows(documents).join(tiles, "doc_id")
    links = tiled.groupBy("home").applyInArrow(lambda table: _tile_links(table, words, percent), "a long, b long")
    found = connected_components(links)
    classes = sets.join(found, sets.doc_id == found.node, "left").select("set_id", F.coalesce("component", "doc_id").alias("component_id"))
    return signed.join(classes, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def band_shape(percent: int) -> int:
    """How many MinHash values make up one of the ``BANDS`` keys.

    Two sets at the threshold t share no key with odds (1 - t**rows)**BANDS;
    the answer is the largest number that keeps those under 1 in 10 million.
    """
    t = percent / 100
    return max(r for r in range(1, 40) if r == 1 or (1 - t**r) ** BANDS < 1e-7)


def shingle_sets(piece: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """Each document's distinct shingles, as sorted fingerprints."""
    data, offsets = ta.text_bytes(piece.column("text"))
    data = ta.LOWER[data]
    starts, _, firsts = ta.word_spans(data, offsets)
    codes = ta.run_codes(data, starts)
    runs = ta.window_codes(codes, words)
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        out.append(np.unique(runs[a : b - words + 1]) if b - a >= words else ta.window_codes(codes[a:b], b - a) if b > a else codes[:0])
    return out


def _signatures(batches, words: int, rows: int):
    factors = np.random.default_rng(7).integers(1, 2**63, BANDS * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for piece in ta.pieces(batches):
        ids, keys = [], []
        sets = shingle_sets(piece, words)
        for own in sets:
            ids.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            if not len(own):
                keys.append(np.zeros(0, np.int64))
                continue
            least = np.full(len(factors), 2**64 - 1, np.uint64)
            for a in range(0, len(own), 256):
                np.minimum(least, (own[a : a + 256, None] * factors).min(0), out=least)
            least = ta.mixed(least).reshape(BANDS, rows)
            keys.append(ta.mixed((least * factors[:rows]).sum(1, dtype=np.uint64) + factors[:BANDS]).view(np.int64))
        offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys)))
        yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.binary()), lists], schema=_SIGNATURES)


def _tiles(sets: DataFrame, percent: int) -> DataFrame:
    """The tiles of each set: one for a small cluster, else one for each pair
    of blocks of its own and the neighbouring size bands.

    Sets that link differ in size by less than one band.  ``home`` is the
    group in which a tile is worked on; small tiles share one.
    """
    n = exchange.bucket_count(sets.sparkSession)
    width = -np.log(percent / 100 - 0.001)
    banded = sets.withColumn("size_band", F.floor(F.log("n_shingles") / F.lit(float(width))).cast("int"))
    blocks = banded.groupBy("component", "size_band").agg(F.sum("n_shingles").alias("total"))
    blocks = blocks.groupBy("component").agg(
        F.sum("total").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("size_band", F.ceil(F.col("total") / TILE_SHINGLES).cast("int")))).alias("blocks"),
    )
    own = F.expr("pmod(xxhash64(doc_id), blocks[size_band])")
    block = F.concat_ws("/", "size_band", own)
    near = F.expr(
        "flatten(transform(array(size_band - 1, size_band, size_band + 1), band -> "
        "if(blocks[band] is null, cast(array() as array<string>), transform(sequence(0, blocks[band] - 1), i -> concat_ws('/', band, i)))))"
    )
    small = F.col("total") <= TILE_SHINGLES
    pairs = F.transform(near, lambda other: F.concat_ws(":", F.least(other, block), F.greatest(other, block)))
    tiled = banded.join(blocks, "component").select("doc_id", "component", small.alias("small"), F.explode(F.when(small, F.array(F.lit(""))).otherwise(pairs)).alias("pair"))
    home = F.when(F.col("small"), F.pmod(F.xxhash64("component"), F.lit(n))).otherwise(F.xxhash64("component", "pair"))
    return tiled.select("doc_id", F.concat_ws(" ", "component", "pair").alias("tile"), home.alias("home"))


def _tile_links(table: pa.Table, words: int, percent: int) -> pa.Table:
    table = table.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
    links = []
    tile, ids, sets = None, [], []
    for piece in ta.pieces(table.to_batches()):
        for name, doc, own in zip(piece.column("tile").to_pylist(), piece.column("doc_id").to_pylist(), shingle_sets(piece, words)):
            if name != tile:
                links += tree_of_links(ids, sets, percent)
                tile, ids, sets = name, [], []
            ids.append(doc)
            sets.append(own)
    links += tree_of_links(ids, sets, percent)
    return pa.Table.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], schema=_LINKS)


def tree_of_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which any chain of links connects.

    Starting anywhere, each set reached looks for links among the sets not
    yet reached; so a set is found once, however many sets it is similar to.
    """
    if len(ids) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    bits = int(min(1 << 13, max(256, 2 << int(sizes.max()).bit_length())))
    maps = np.zeros((len(sets), bits // 8), np.uint8)
    for row, own in zip(maps, sets):
        hit = np.zeros(bits, bool)
        hit[own % np.uint64(bits)] = True
        row[:] = np.packbits(hit)
    maps = maps.view(np.uint64)
    links, rest = [], np.arange(len(sets))
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            mine, theirs = maps[i], maps[rest]
            # A bit that only one side has stands for at least one shingle that the other lacks.
            most = np.minimum(sizes[i] - np.bitwise_count(mine & ~theirs).sum(1, dtype=np.int64), sizes[rest] - np.bitwise_count(theirs & ~mine).sum(1, dtype=np.int64))
            both = sizes[i] + sizes[rest]
            hit = np.zeros(len(rest), bool)
            for k in np.flatnonzero(most * (100 + percent) >= percent * both).tolist():
                common = _common(sets[i], sets[int(rest[k])])
                hit[k] = common * (100 + percent) >= percent * both[k]
            links += [(ids[int(j)], ids[i]) for j in rest[hit]]
            reached += rest[hit].tolist()
            rest = rest[~hit]
    return links


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    at = np.searchsorted(a, b)
    at[at == len(a)] = 0
    return int(np.count_nonzero(a[at] == b))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates: four-word shingles that
    overlap by 85 percent or more, directly or through other documents."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), 4, 85)
