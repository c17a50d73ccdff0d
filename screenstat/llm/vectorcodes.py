"""Compress vectors to short codes by a codebook for each part of the vector.

Vectors are read once into blocks that hold, for every dimension, the distinct
integers that occur and a small code for each row.  Squared differences are
then tabulated for distinct integers instead of rows: a part's distance to all
entries of its codebook is a gather and an addition for each dimension.
Codebooks are refined by rounds over these blocks; what a round brings to the
driver is one sum for each entry and dimension, however many vectors there are.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.session import checkpointed

LIMIT = 2**26  # scaled components from here on have no squared distance that surely fits 64 bits
ROWS_AT_ONCE = 4096
_VALUE = pa.struct([("integers", pa.binary()), ("codes", pa.binary())])
_BLOCKS = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())), ("dimensions", pa.list_(_VALUE))])
BLOCKS = "ids array<long>, labels array<string>, dimensions array<struct<integers binary, codes binary>>"
_CODED = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("code", pa.string()), ("error", pa.int64())])
_SUMS = pa.schema([("dimension", pa.int32()), ("entry", pa.int32()), ("total", pa.int64()), ("n", pa.int64())])


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` (vec_id, embedding, label) and the codebooks.

    Components count as floor(scale * x).  Each of the ``parts`` equal pieces
    of a vector gets the index of the nearest entry of its codebook (squared
    distance, ties to the lower index).  Codebooks start as the vectors of the
    smallest ids; each round replaces an entry by the floor of its members'
    mean, entry by entry and component by component, and leaves unused entries.

    Returns a DataFrame with vec_id, label (as text), code (two hex digits for
    each part) and error, the squared distances summed over the parts; and for
    each part an array with a row for each entry.

    Left out are vectors that are null, hold a null, a non-finite component or
    one of 2**26 or more once scaled, or differ in length from the first one.
    A length that parts don't divide gives pieces whose lengths differ by one.
    Rows that repeat an id are coded each for itself and start an entry each,
    in order of their components; rows without an id are coded but start none.
    Fewer vectors than ``entries`` give fewer entries; none give empty results.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    usable = F.expr(f"embedding is not null and forall(cast(embedding as array<double>), x -> x is not null and not isnan(x) and abs(x) < {LIMIT / scale!r}D)")
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), scaled.alias("vector"))
    seeds = [r.vector for r in rows.where("vec_id is not null").orderBy("vec_id", "vector").select("vector").limit(entries).collect()]
    if not seeds:
        return spark.createDataFrame([], "vec_id long, label string, code string, error long"), [np.zeros((0, 0), np.int64)] * parts
    size = len(seeds[0])
    first = np.array([v for v in seeds if len(v) == size], np.int64)
    edges = [i * size // parts for i in range(parts + 1)]
    books = [first[:, a:b] for a, b in zip(edges[:-1], edges[1:])]
    blocks = checkpointed(rows.where(F.size("vector") == size).mapInArrow(_blocks, BLOCKS))
    for _ in range(rounds):
        sums = blocks.mapInArrow(partial(_member_sums, books=books), "dimension int, entry int, total long, n long")
        # At most one row for each entry and dimension.
        for r in sums.groupBy("dimension", "entry").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            part = int(np.searchsorted(edges, r.dimension, "right")) - 1
            books[part][r.entry, r.dimension - edges[part]] = r.total // r.n
    return blocks.mapInArrow(partial(_codes, books=books), "vec_id long, label string, code string, error long"), books


def _blocks(batches):
    """Each batch's dimensions as sorted distinct integers and the rows' places among them."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = batch.column("vector")
        values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        dimensions = []
        for column in values.T:
            integers, codes = np.unique(column, return_inverse=True)
            dimensions.append({"integers": integers.astype("<i4").tobytes(), "codes": codes.astype("<u4" if len(integers) > 1 << 16 else "<u2").tobytes()})
        yield pa.RecordBatch.from_arrays([pa.array([batch.column("vec_id").to_pylist()], _BLOCKS[0].type), pa.array([batch.column("label").to_pylist()], _BLOCKS[1].type), pa.array([dimensions], _BLOCKS[2].type)], schema=_BLOCKS)


def _read(batches):
    """Ids, labels and (integers, codes) of every dimension, block by block."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            read = lambda d: (np.frombuffer(d["integers"], "<i4").astype(np.int64), np.frombuffer(d["codes"], "<u4" if len(d["integers"]) > 4 << 16 else "<u2"))
            yield block["ids"], block["labels"], [read(d) for d in block["dimensions"]]


def nearest(dimensions: list[tuple[np.ndarray, np.ndarray]], book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry of a codebook, and its squared distance."""
    n = len(dimensions[0][1]) if dimensions else 0
    tables = [(integers[:, None] - column) ** 2 for (integers, _), column in zip(dimensions, book.T)]
    which, least = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for a in range(0, n, ROWS_AT_ONCE):
        distance = np.zeros((min(ROWS_AT_ONCE, n - a), len(book)), np.int64)
        for table, (_, codes) in zip(tables, dimensions):
            distance += table[codes[a : a + ROWS_AT_ONCE]]
        which[a : a + ROWS_AT_ONCE] = distance.argmin(1)
        least[a : a + ROWS_AT_ONCE] = distance.min(1)
    return which, least


def _by_part(dimensions: list, books: list[np.ndarray]):
    """Each codebook with its dimensions and the number of dimensions before them."""
    before = 0
    for book in books:
        yield book, dimensions[before : before + book.shape[1]], before
        before += book.shape[1]


def _member_sums(batches, books: list[np.ndarray]):
    for _, _, dimensions in _read(batches):
        out = []
        for book, own, before in _by_part(dimensions, books):
            which, _ = nearest(own, book)
            members = np.bincount(which, minlength=len(book))
            used = np.flatnonzero(members)
            for i, (integers, codes) in enumerate(own):
                held = np.bincount(which * len(integers) + codes, minlength=len(book) * len(integers)).reshape(len(book), -1)
                out.append((np.full(len(used), before + i), used, (held @ integers)[used], members[used]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), f.type) for x, f in zip(zip(*out), _SUMS)], schema=_SUMS)


def _codes(batches, books: list[np.ndarray]):
    for ids, labels, dimensions in _read(batches):
        found = [nearest(own, book) if own else (np.zeros(len(ids), np.int64),) * 2 for book, own, _ in _by_part(dimensions, books)]
        codes = np.stack([which for which, _ in found], 1).astype(np.uint8)
        error = sum(least for _, least in found)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(labels, pa.string()), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], schema=_CODED)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, its label's error in all, and a digest
    of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    coded = checkpointed(coded)
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
