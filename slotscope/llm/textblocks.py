"""Vectorised text helpers for Arrow batches: bytes, segments, words and their hashes.

Hashes are polynomial over random byte values modulo 2**64 and then mixed, so
that they agree between processes and equal bytes always hash alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

# Bytes that words consist of: everything but blank, tab to carriage return;
# or, for normalised words, ASCII letters and digits and all non-ASCII bytes.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[32, *range(9, 14)]] = False
ALNUM = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_POWERS: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    if not _POWERS or len(_POWERS[0]) < n:
        up, down = np.full(max(n, 1 << 18) * 5 // 4, _BASE), np.full(max(n, 1 << 18) * 5 // 4, _INVERSE)
        up[0] = down[0] = 1
        _POWERS[:] = np.cumprod(up), np.cumprod(down)
    return _POWERS[0][:n], _POWERS[1][:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    if not len(column):
        return np.zeros(1, np.int64), data[:0]
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut to ``size`` bytes of text, or to single rows that are longer.

    Work arrays take several times a block's size, so this bounds a task's memory.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; entry i covers the bytes before i."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(len(data))[0], out=out[1:])
    return out


def segment_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each [start, end) of the text behind ``prefix``."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


@dataclass
class Segments:
    """Pieces of a batch's texts: byte ranges, the row each lies in, and per row its first piece."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    first: np.ndarray


def segments(offsets: np.ndarray, inside: np.ndarray) -> Segments:
    """Maximal runs of bytes marked ``inside`` that don't cross texts."""
    before = np.empty(len(inside) + 1, bool)
    before[0] = False
    before[1:] = inside
    edges = offsets[1:-1]
    before[edges] = False
    after = np.empty(len(inside) + 1, bool)
    after[-1] = False
    after[:-1] = inside
    starts = np.flatnonzero(after & ~before)
    after[edges] = False
    before[1:] = inside
    ends = np.flatnonzero(before & ~after)
    first = np.searchsorted(starts, offsets)
    return Segments(starts, ends, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def words(offsets: np.ndarray, data: np.ndarray, of: np.ndarray) -> tuple[Segments, np.ndarray]:
    """Words made of the bytes in table ``of``, with their hashes."""
    found = segments(offsets, of[data])
    return found, segment_hashes(prefix_hash(data), found.starts, found.ends)


def windows(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words in one row, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = np.flatnonzero(row[:n] == row[size - 1:])
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k:k + n]
    return mix(total[whole]), whole


def sums(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per row, the sum of ``marks`` between its offsets."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
