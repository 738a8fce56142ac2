"""Stretches of a text that repeat the same words over and over, found by internal pattern matching.

A run is a stretch of words with smallest period q, at least ``MIN_POWERS`` periods and
``MIN_WORDS`` words long, that no neighbouring word extends. Every run holds one of a few
blocks (of 8, 12, 16, 24, 32, ... words, at regular places) that is at least a period long
and stands again q words later. Occurrences that overlap their block are an
arithmetic progression, so the next one gives the period.

The next occurrence comes from a suffix array of the text. Suffixes that start with a block are
an interval of it, and a wavelet tree over the array finds the least position after
the block's own in that interval. Suffixes whose first 8 words stand only once
can't lie in a run and are not sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotscope.llm import textblocks as tb

MIN_WORDS = 24
MIN_POWERS = 3
SHORTEST_BLOCK = 8

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Sequence:
    """Words by hash and text, with the lengths of equal stretches from or before two places."""

    def __init__(self, hashes: np.ndarray, row: np.ndarray, first: np.ndarray):
        self.row, self.first = row, first
        up, self.down = tb.powers(len(hashes) + 1)
        self.sums = np.append(np.uint64(0), np.cumsum(tb.mix(hashes) * up[:-1]))

    def _longest(self, limit: np.ndarray, equal) -> np.ndarray:
        length = np.zeros(len(limit), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            longer = length + (1 << bit)
            fits = np.flatnonzero(longer <= limit)
            hit = fits[equal(fits, longer[fits])]
            length[hit] = longer[hit]
        return length

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from places a < b on, up to the end of b's text."""
        return self._longest(self.first[self.row[b] + 1] - b,
                             lambda k, n: self._hash(a[k], a[k] + n) == self._hash(b[k], b[k] + n))

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words before places a < b, down to the start of a's text."""
        return self._longest(a - self.first[self.row[a]],
                             lambda k, n: self._hash(a[k] - n, a[k]) == self._hash(b[k] - n, b[k]))


def suffix_array(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Places whose next ``SHORTEST_BLOCK`` words stand elsewhere in the text too, in the order of their suffixes.

    Places are ordered by blocks of twice the length in each round, from the ranks of both halves.
    """
    blocks, at = tb.windows(hashes, row, SHORTEST_BLOCK)
    key = tb.mix(blocks ^ tb.mix(row[at].astype(np.uint64)))
    order = np.argsort(key)
    new = np.append(True, key[order][1:] != key[order][:-1])[:len(key)]
    again = ~new | ~np.append(new[1:], True)[:len(key)]
    places, new = at[order[again]], new[again]
    n, length = len(hashes), SHORTEST_BLOCK
    rank = np.arange(n) + len(places)  # a block that stands once has a rank of its own
    open_ = np.arange(len(places))
    while len(open_):
        starts = np.flatnonzero(new)
        size = np.diff(np.append(starts, len(open_)))
        rank[places[open_]] = np.repeat(open_[starts], size)
        open_ = open_[np.repeat(size > 1, size)]
        here = places[open_]
        after = here + length
        after = np.where(after < n, rank[np.minimum(after, n - 1)], after + len(places))
        key = rank[here] * (2 * n + length + len(places)) + after
        order = np.argsort(key)
        places[open_], key = here[order], key[order]
        new = np.append(True, key[1:] != key[:-1])[:len(key)]
        length *= 2
    return places


class WaveletTree:
    """Range successor over a permutation of 0..n-1: one level per bit, each with running counts of zeros."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(len(values) - 1, 1).bit_length())):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(~one))))
            values = np.concatenate((values[~one], values[one]))

    def successor(self, start: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The least value >= ``least`` in each range [start, end), or -1."""
        smaller, a, b = np.zeros(len(start), np.int64), start, end
        for bit, zeros in self.levels:
            one, za, zb = (least >> bit & 1).astype(bool), zeros[a], zeros[b]
            smaller += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = smaller < end - start
        a, b, value = start, end, np.zeros(len(start), np.int64)
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            one = smaller >= zb - za
            smaller = np.where(one, smaller - (zb - za), smaller)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        return np.where(found, value, -1)


def _block_sizes() -> Iterator[tuple[int, int]]:
    """(length, distance) of blocks, so that every run holds a block of a period or more and its next occurrence."""
    yield SHORTEST_BLOCK, SHORTEST_BLOCK
    length = SHORTEST_BLOCK
    while True:
        yield length * 3 // 2, length // 2
        length *= 2
        yield length, length // 2


def find_runs(hashes: np.ndarray, row: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, length, period) of all runs in order of start and period; words ``first[i]`` to ``first[i + 1]`` are text i."""
    places = suffix_array(hashes, row)
    if not len(places):
        return (np.zeros(0, np.int64),) * 3
    text = Sequence(hashes, row, first)
    in_order = np.sort(places)
    number = np.searchsorted(in_order, places)
    tree, suffix_of = WaveletTree(number), np.empty(len(places), np.int64)
    suffix_of[number] = np.arange(len(places))
    left, right = np.minimum(places[:-1], places[1:]), np.maximum(places[:-1], places[1:])
    common = np.zeros(len(places) - 1, np.int64)  # words that neighbours in the array have in common
    same = np.flatnonzero(row[left] == row[right])
    common[same] = text.equal_after(left[same], right[same])
    found = []
    for length, distance in _block_sizes():
        if common.max() < length:
            break
        edges = np.concatenate(([0], np.flatnonzero(common < length) + 1, [len(places)]))
        block = np.flatnonzero(in_order % distance == 0)
        group = np.searchsorted(edges, suffix_of[block], "right")
        several = (edges[group] - edges[group - 1] > 1) & (block + 1 < len(places))
        block, group = block[several], group[several]
        following = tree.successor(edges[group - 1], edges[group], block + 1)
        block, following = in_order[block[following >= 0]], in_order[following[following >= 0]]
        near = following - block <= length
        found.append((block[near], following[near]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    a, b = (np.concatenate(x) for x in zip(*found))
    start = a - text.equal_before(a, b)
    period, length = b - a, b + text.equal_after(a, b) - start
    runs = np.unique(np.stack((start, period, length))[:, length >= np.maximum(MIN_WORDS, MIN_POWERS * period)], axis=1)
    return runs[0], runs[2], runs[1]


def _join_words(data: np.ndarray, found: tb.Segments, keep: np.ndarray) -> pa.Array:
    """Per text, its words marked in ``keep`` with one blank between them."""
    starts, ends, row = found.starts[keep], found.ends[keep], found.row[keep]
    later = np.flatnonzero(np.append(False, row[1:] == row[:-1])[:len(row)])
    starts = starts.copy()
    starts[later] -= 1  # the byte before a word that isn't the first is white space
    size = np.bincount(row, ends - starts, len(found.first) - 1).astype(np.int64)
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    data = data.copy()
    data[starts[later]] = 32
    out = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    offsets = np.append(0, np.cumsum(size))
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(out)))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row of ``docs`` (doc_id, text).

    ``runs`` has the start, length and period of every run, counted in words from 0, by start and period.
    ``collapsed`` are the words with one blank between them, without those that a run repeats after its first
    period. A null text counts as empty, and has no words and no runs. Each row stands for itself, so
    repeated rows and ids give repeated results. Other columns are not read.
    """
    def work(batches):
        for batch in tb.blocks(batches):
            offsets, data = tb.utf8(batch.column("text"))
            found, hashes = tb.words(offsets, data, tb.NOT_BLANK)
            start, length, period = find_runs(hashes, found.row, found.first)
            edge = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, start + length, -1)
            of = found.row[start]
            runs = pa.StructArray.from_arrays([pa.array(start - found.first[of]), pa.array(length), pa.array(period)],
                                              fields=list(RUNS.value_type))
            cuts = np.searchsorted(of, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.first)), pa.ListArray.from_arrays(pa.array(cuts), runs),
                 _join_words(data, found, np.cumsum(edge[:-1]) == 0).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        work, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
