"""Find out which fingerprints of a document other documents share.

Fingerprints travel as packed arrays, one row for a task's batch and bucket,
so a table with billions of windows moves as a few large rows.  Every batch
settles first what it can see itself and sends only one witness for each
distinct fingerprint: a fingerprint held by a third of all documents costs
one entry for each batch, never a group of all its holders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.llm.textarrays import U64

ASKED = "bucket int, known boolean, docs binary, codes binary"
ANSWERED = "home int, docs binary, codes binary"
_ASKED = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("docs", pa.binary()), ("codes", pa.binary())])
HOME_ROWS = pa.schema([("home", pa.int32()), ("docs", pa.binary()), ("codes", pa.binary())])


def bucket_count(spark: SparkSession) -> int:
    """Buckets grow with the shuffle partitions set for the input's size.

    An even number.  Texts have half as many homes, because every home may
    send a row to every bucket.
    """
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def home_of(docs: np.ndarray, buckets: int) -> np.ndarray:
    """The home in which a document meets its answers (as in ``meeting``)."""
    homes = buckets // 2
    return (docs % homes + docs // homes) % homes


def text_rows(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; rows without an id take no part."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")


def meeting(documents: DataFrame, answered: DataFrame, work, schema: str) -> DataFrame:
    """``work(documents, answers)`` on the texts and answers of each home bucket."""
    n = bucket_count(documents.sparkSession) // 2
    home = F.expr(f"cast(pmod(pmod(doc_id, {n}) + (doc_id - pmod(doc_id, {n})) div {n}, {n}) as int)")
    texts = text_rows(documents).withColumn("home", home)
    return texts.groupBy("home").cogroup(answered.groupBy("home")).applyInArrow(lambda docs, known: work(docs, known), schema)


def only(table: pa.Table, docs: np.ndarray) -> pa.Table:
    """The rows of the documents that have answers."""
    return table.filter(pc.is_in(table.column("doc_id"), value_set=pa.array(np.unique(docs), pa.int64())))


def packed(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch."""
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)


def settled(docs: np.ndarray, codes: np.ndarray, later: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Entries in order of code and document, which of them hold a shared code
    (with ``later``: one that a smaller document id holds), and the first of
    each code."""
    order = np.argsort(codes, kind="stable") if not later else np.lexsort((docs, codes))
    docs, codes = docs[order], codes[order]
    first = np.ones(len(codes), bool)
    first[1:] = codes[1:] != codes[:-1]
    starts = np.flatnonzero(first)
    sizes = np.diff(starts, append=len(codes))
    hit = docs > np.repeat(docs[starts], sizes) if later else np.repeat(sizes > 1, sizes)
    return docs, codes, hit, first


def packed_by(keys: np.ndarray, docs: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """One packed row for each key; ids are stored as differences, which
    compress well."""
    order = np.lexsort((docs, keys))
    keys, docs, codes = keys[order], docs[order], codes[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(keys)]):
        yield int(keys[a]), np.diff(docs[a:b], prepend=0).tobytes(), codes[a:b].tobytes()


def unpacked(table: pa.Table | pa.RecordBatch, kind) -> tuple[np.ndarray, np.ndarray]:
    """Document ids and codes of packed rows."""
    docs = [np.cumsum(np.frombuffer(x, np.int64)) for x in table.column("docs").to_pylist()]
    codes = [np.frombuffer(x, kind) for x in table.column("codes").to_pylist()]
    return np.concatenate([np.zeros(0, np.int64), *docs]), np.concatenate([np.zeros(0, kind), *codes])


def ask(docs: np.ndarray, codes: np.ndarray, buckets: int, later: bool, kind) -> pa.RecordBatch:
    """The rows that a batch sends: what it knows already, and a witness for
    each distinct code."""
    docs, codes, hit, first = settled(docs, codes, later)
    bucket = (codes >> U64(40)).astype(np.int64) % buckets
    codes = codes.astype(kind)
    rows = [(k, False, d, c) for k, d, c in packed_by(bucket[first], docs[first], codes[first])]
    # Settled entries need no meeting place: they are dealt by document, so a hot code spreads.
    hit[1:] &= first[1:] | (docs[1:] != docs[:-1])
    rows += [(k, True, d, c) for k, d, c in packed_by(home_of(docs[hit], buckets), docs[hit], codes[hit])]
    return packed(rows, _ASKED)


def answers(asked: DataFrame, later: bool, kind) -> DataFrame:
    """Shared (document, code) entries, packed by the document's home bucket."""
    buckets = bucket_count(asked.sparkSession)

    def settle(table: pa.Table) -> pa.Table:
        known = table.column("known").combine_chunks()
        docs, codes = unpacked(table.filter(known), kind)
        more, new, hit, _ = settled(*unpacked(table.filter(pc.invert(known)), kind), later)
        docs, codes = np.concatenate([docs, more[hit]]), np.concatenate([codes, new[hit]])
        return pa.Table.from_batches([packed(list(packed_by(home_of(docs, buckets), docs, codes)), HOME_ROWS)])

    return asked.groupBy("bucket").applyInArrow(settle, ANSWERED)


def held(docs: np.ndarray, codes: np.ndarray, known_docs: np.ndarray, known_codes: np.ndarray) -> np.ndarray:
    """Which (document, code) entries are among the known ones."""
    if not len(known_codes) or not len(codes):
        return np.zeros(len(codes), bool)
    pair = lambda d, c: c.astype(U64) * U64(0x9E3779B97F4A7C15) + d.astype(U64) * U64(0xD6E8FEB86659FD93)
    known = np.unique(pair(known_docs, known_codes))
    wanted = pair(docs, codes)
    at = np.searchsorted(known, wanted)
    at[at == len(known)] = 0
    return known[at] == wanted
