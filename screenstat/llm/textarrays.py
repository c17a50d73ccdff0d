"""Texts of an Arrow batch as NumPy arrays: bytes, words and window fingerprints.

All functions work on many documents at once.  Words are maximal runs of
bytes other than space and the control characters tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
IS_SPACE = np.isin(np.arange(256), _SPACES)
# One random odd 64-bit code per byte value; white space counts as nothing.
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_WORD_CODES = np.where(IS_SPACE, U64(0), BYTE_CODES)
_BASE = U64(0x9E3779B97F4A7C15)
_MIX = U64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes with their bits spread, so that any bits of them can pick a bucket."""
    codes = (codes ^ (codes >> U64(32))) * _MIX
    return codes ^ (codes >> U64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and each text's offset (one more
    than there are texts).  Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def pieces(batches, limit: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the column ``text`` has about ``limit`` bytes in
    each; a longer text comes alone and whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each document's first word (one more
    than there are documents)."""
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def run_codes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray = _WORD_CODES) -> np.ndarray:
    """A 64-bit fingerprint of each run of bytes, from its start to the next
    one's.  Bytes whose code is 0 end a run and don't count."""
    if not len(starts):
        return np.zeros(0, U64)
    widths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, widths)
    powers = np.cumprod(np.full(int(widths.max()) + 1, _BASE, U64))
    return mixed(np.add.reduceat(codes[data[starts[0] :]] * powers[place], starts - starts[0]))


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of every run of ``length`` consecutive codes.

    Fingerprints of half-length runs are joined, so the work grows with the
    logarithm of the length.
    """
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, U64)
    done, out, size, power = 0, None, 1, codes
    while True:
        if length & size:
            out = power[:n] if out is None else _joined(out, power[done : done + n])
            done += size
        size *= 2
        if size > length:
            return out
        power = _joined(power[: len(power) - size // 2], power[size // 2 :])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * _BASE
    out += right
    out ^= out >> U64(31)
    out *= _MIX
    return out


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` consecutive values."""
    n, size = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while size * 2 <= width:
        values = pick(values[: len(values) - size], values[size:])
        size *= 2
    return values[:n] if size == width else pick(values[:n], values[width - size : width - size + n])


def inside_one(offsets: np.ndarray, length: int, total: int) -> np.ndarray:
    """For each window start, whether the window ends in the same document."""
    n = total - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    change = np.zeros(total + 1, np.int32)
    stop = np.maximum(offsets[1:] - length + 1, offsets[:-1])  # windows start from offsets[i] to before stop
    np.add.at(change, offsets[:-1], 1)
    np.add.at(change, stop, -1)
    return np.cumsum(change[:n]) > 0


def covered(starts: np.ndarray, lengths, total: int) -> np.ndarray:
    """Which of ``total`` places lie in one of the runs."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:total]) > 0
