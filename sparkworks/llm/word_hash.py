"""Vectorised word and shingle hashing over Arrow string columns.

Texts stay UTF-8 bytes in one buffer.  Words are runs of bytes other than
space and the five ASCII control spaces, found and hashed with numpy, so no
Python loop touches single words.  Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SHINGLE = 5

_RNG = np.random.default_rng(20_240_229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _RNG.integers(1, 2**63, SHINGLE + 1, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C13

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True

# Byte values with A-Z lower-cased.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    p = np.full(n, _BASE, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


@dataclass
class Texts:
    """Some rows of a string column: their bytes and each row's end."""
    first: int
    data: np.ndarray
    ends: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]]).astype(np.int64)


def text_chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of rows of about ``chunk_bytes``.  A
    longer row is a run of its own; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + n + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        stop = min(max(stop, row + 1), n)
        yield Texts(row, data[offsets[row]: offsets[stop]], offsets[row + 1: stop + 1] - offsets[row])
        row = stop


@dataclass
class Words:
    """Words of a chunk in order: byte range, row and hash of each."""
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def words_of(texts: Texts, lower: bool = True) -> Words:
    data, ends = texts.data, texts.ends
    inside = ~_SPACE[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = texts.starts[texts.starts < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:] & before[1:]
    stops = np.flatnonzero(inside & ~after) + 1
    rows = np.searchsorted(ends, starts, "right")
    if not len(starts):
        return Words(starts, stops, rows, np.zeros(0, np.uint64))
    lengths = stops - starts
    at = np.flatnonzero(inside)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(at)) - np.repeat(first, lengths)
    values = _BYTE[_LOWER[data[at]] if lower else data[at]] * _powers(int(lengths.max()))[place]
    return Words(starts, stops, rows, mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)))


def range_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next, the last one to the end."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _BYTE[data[starts[0]:]] * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0]) + lengths.astype(np.uint64))


def shingles_of(words: Words, n_rows: int, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every ``width``-word shingle with its row and first word.  A
    row with fewer words has its whole word sequence as one shingle."""
    counts = np.bincount(words.rows, minlength=n_rows)
    n = len(words.hashes)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(min(width, n)):
        here = left > k
        part = np.zeros(n, np.uint64)
        part[: n - k] = words.hashes[k:] * _PLACE[k]
        total += np.where(here, part, np.uint64(0))
    size = np.minimum(counts, width)[words.rows]
    whole = (left >= width) | ((counts[words.rows] < width) & (left == counts[words.rows]))
    at = np.flatnonzero(whole)
    return mix(total[at] + size[at].astype(np.uint64)), words.rows[at], at
