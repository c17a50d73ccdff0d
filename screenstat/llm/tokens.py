"""Token ids of a corpus as directly addressable codes.

Ids are cut into chunks of eight bits.  A block of ids holds one level for
each chunk: the chunks themselves, a bitmap that says which ids go on at the
next level, and a directory with the number of such ids before each stretch
of the bitmap.  Small ids take one byte, and any id can be read alone: its
place at the next level is the rank of its bit.

Blocks are rows of Parquet files in ascending order of doc_id.  Spark commits
the files, so any storage it writes to will do and a lost executor leaves no
half-written file behind.
"""

from __future__ import annotations

import os
import uuid
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenstat.llm import exchange
from screenstat.llm import textarrays as ta
from screenstat.session import checkpoint_root

BLOCKS = "part int, before long, n_tokens long, docs array<long>, uses array<long>, sizes array<long>, levels array<struct<chunks binary, more binary, ranks binary>>"
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_BLOCKS = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("docs", pa.list_(pa.int64())), ("uses", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL))])
WORDS_AT_ONCE = 10_000  # the tokenizer needs a lot of memory for each word of one call
STRETCH = 64  # bytes of a bitmap between two entries of its directory
# Marks that start a token of their own after a letter: all but the apostrophe of
# contractions and the bar inside special tokens.
_MARKS = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"))


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, uses: str | None = None) -> None:
    """Encode every text and write its ids, closed by ``end_id``, to ``path``.

    ``tokenizer_file`` is a tokenizer of the tokenizers library that splits at
    white space and drops it, read on the driver.  Null and empty texts have
    the closing id alone.  Rows without an id are left out; rows that repeat
    an id are written one after the other.  ``uses`` names a column that says
    how often a document is trained on; it is stored beside the ids, which are
    written once.  Other columns are ignored.
    """
    count = F.col(uses).cast("long") if uses else F.lit(1).cast("long")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), count.alias("uses")).where("doc_id is not null")
    # Larger parts have more words in common, and each distinct word is encoded once in a part.
    parts = max(1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2)
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(partial(_blocks, tokenizer=Path(tokenizer_file).read_text(encoding="utf-8"), end_id=end_id), BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each written document with ``uses``, ``start``, the number of ids before
    it, n_tokens and ``ids``, its ids as little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each writing task, so the running sum is short and safe to broadcast.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    read = blocks.drop("n_tokens").mapInArrow(_read_blocks, "part int, doc_id long, uses long, place long, n_tokens long, ids binary")
    return read.join(F.broadcast(earlier), "part").select("doc_id", "uses", (F.col("earlier") + F.col("place")).alias("start"), "n_tokens", "ids")


class Encoder:
    """Encodes texts word by word, each distinct word once."""

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Whether letters may be made small before encoding, so fewer words differ.
        self.any_case = self.tokenizer.encode("ABC Xyz").ids == self.tokenizer.encode("abc xyz").ids
        vocabulary, ending = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if ending:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(ending)]] = True
        # Sorted fingerprints of the words encoded so far, and where their ids are.
        self.known, self.place = np.full(1, 2**64 - 1, np.uint64), np.full(1, -1, np.int64)
        self.ids, self.ends, self.used = np.zeros(1 << 16, np.uint32), np.zeros(1, np.int64), 0

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The texts' ids end to end, and the number of ids of each."""
        data, offsets = ta.text_bytes(column)
        starts, ends, firsts = ta.word_spans(data, offsets)
        # "word," and "word***" need no entry beside "word".
        if self.any_case and b"<|" not in data.tobytes():  # special tokens keep their case
            data = ta.LOWER[data]
        letter = (ta.LOWER[data] >= 97) & (ta.LOWER[data] <= 122)
        accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] & 0xDF != 0x97)  # two bytes each
        letter[1:] |= accented
        cut = np.flatnonzero(letter[:-1] & _MARKS[data[1:]]) + 1 if len(data) else starts
        cut = cut[~np.isin(cut, offsets)]
        starts = np.sort(np.concatenate([starts, cut]))
        stops = np.minimum(np.append(starts[1:], len(data)), ends[np.searchsorted(ends, starts, "right")]) if len(starts) else starts
        firsts = np.searchsorted(starts, offsets)
        codes, at, which = np.unique(ta.run_codes(data, starts), return_index=True, return_inverse=True)
        at_known = np.searchsorted(self.known, codes)
        place = self.place[np.minimum(at_known, len(self.known) - 1)]
        place[self.known[np.minimum(at_known, len(self.known) - 1)] != codes] = -1
        new = np.flatnonzero(place < 0)
        if len(new):
            letter[:-1] |= accented
            others = np.concatenate([[0], np.cumsum(~letter)])
            a, b = starts[at[new]], stops[at[new]]
            plain = others[a] == others[b]
            text, order = data.tobytes(), np.argsort(~plain, kind="stable")
            words = [text[x:y].decode() for x, y in zip(a[order].tolist(), b[order].tolist())]
            place[new[order]] = np.arange(len(new)) + len(self.ends) - 1
            self.known = np.insert(self.known, at_known[new], codes[new])
            self.place = np.insert(self.place, at_known[new], place[new])
            n = int(plain.sum())
            for a in range(0, n, WORDS_AT_ONCE):
                self._encode_plain(words[a : min(a + WORDS_AT_ONCE, n)])
            self._encode_each(words[n:])
        word = place[which]
        lengths = self.ends[word + 1] - self.ends[word]
        # Closing ids go in after the last word of each text.
        total = np.concatenate([[0], np.cumsum(lengths)])
        sizes = np.diff(total[firsts]) + 1
        shift = np.repeat(np.arange(len(sizes)), np.diff(firsts))
        out = np.full(int(sizes.sum()), end_id, np.uint32)
        step = np.arange(total[-1]) - np.repeat(total[:-1], lengths)
        out[np.repeat(total[:-1] + shift, lengths) + step] = self.ids[np.repeat(self.ends[word], lengths) + step]
        return out, sizes

    def _encode_plain(self, words: list[str]) -> None:
        """Encode words of letters alone in one go; each ends with a token that ends words."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        last = np.flatnonzero(self.ends_word[ids])
        if len(last) == len(words):
            self._add(ids, np.diff(last, prepend=-1))
        else:  # a tokenizer that doesn't mark the ends of words
            self._encode_each(words)

    def _encode_each(self, words: list[str]) -> None:
        ids = [word.ids for word in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.array([len(x) for x in ids], np.int64)
        self._add(np.fromiter((x for word in ids for x in word), np.uint32, int(sizes.sum())), sizes)

    def _add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        while self.ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.ends[-1] - len(ids) : self.ends[-1]] = ids


def coded(ids: np.ndarray) -> list[dict]:
    """The levels of a block of ids."""
    levels = []
    while True:
        more = ids > 255
        bits = np.packbits(more)
        counts = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), STRETCH), dtype=np.uint32) if len(bits) else bits
        levels.append({"chunks": (ids & 255).astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": (np.cumsum(counts) - counts).astype("<u4").tobytes()})
        ids = ids[more] >> 8
        if not len(ids):
            return levels


def decoded(levels: list[dict]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        chunks[np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks)).astype(bool)] |= ids << 8
        ids = chunks
    return ids


def id_at(levels: list[dict], place: int) -> int:
    """One id of a block, found without reading the others."""
    value = 0
    for i, level in enumerate(levels):
        value |= level["chunks"][place] << 8 * i
        more, byte = level["more"], place // 8
        if not more[byte] >> 7 - place % 8 & 1:
            break
        stretch = byte // STRETCH
        rank = int.from_bytes(level["ranks"][4 * stretch : 4 * stretch + 4], "little")
        rank += int.from_bytes(more[stretch * STRETCH : byte], "big").bit_count() + (more[byte] >> 8 - place % 8).bit_count()
        place = rank
    return value


def _blocks(batches, tokenizer: str, end_id: int):
    encoder, before = Encoder(tokenizer), 0
    for piece in ta.pieces(batches, 500_000):
        ids, sizes = encoder.encode(piece.column("text"), end_id)
        row = (TaskContext.get().partitionId(), before, len(ids), piece.column("doc_id").to_numpy(), piece.column("uses").to_numpy(), sizes, coded(ids))
        yield exchange.packed([row], _BLOCKS)
        before += len(ids)


def _read_blocks(batches):
    for batch in batches:
        for i in range(batch.num_rows):  # one block at a time
            row = batch.slice(i, 1).to_pylist()[0]
            ids = decoded(row["levels"]).astype("<u4").tobytes()
            ends = np.cumsum([0, *row["sizes"]])
            own = [ids[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(own), pa.int32()), pa.array(row["docs"], pa.int64()), pa.array(row["uses"], pa.int64()), pa.array(ends[:-1] + row["before"]), pa.array(row["sizes"], pa.int64()), pa.array(own, pa.binary())], ["part", "doc_id", "uses", "place", "n_tokens", "ids"])


def token_file(spark: SparkSession, documents: DataFrame, tokenizer_file: str | None = None, uses: str | None = None) -> DataFrame:
    """Write the documents' token ids to a new folder beside the session's
    checkpoints, read them back, and return each document's uses, place,
    length and checksum."""
    path = os.path.join(checkpoint_root(spark), "token-blocks", uuid.uuid4().hex)
    write_tokens(documents, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2, uses)
    return read_tokens(spark, path).select("doc_id", "uses", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as written."""
    return token_file(spark, spark.read.parquet(f"{data_dir}/documents.parquet")).drop("uses")
