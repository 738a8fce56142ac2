"""Exact substring dedup: bytes of 50-byte strings that a document of a smaller id also holds go.

Every text is cut into pieces so that equal 50-byte strings lie in pieces of equal key:
a piece is a run of 50-byte strings whose least 16-byte hash is the same, and that hash is
its key. The keys alone are compared first, and only pieces whose key is found in more than
one document go on to the bucket of their key. Each task sorts the suffixes of a bucket in
two stages. Those smaller than their successor are sorted
directly, and the order of all others follows from one scan over the sorted buckets of
first bytes. Neighbours in that order with a common prefix of 50 bytes hold equal strings.

Of pieces that are equal within a block of text only the first is sent on, so a
passage in very many documents costs each block one piece.

Null text counts as empty. Rows that share an id count as one document and lose nothing to each other.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from slotscope.llm import textblocks as tb

LENGTH = 50
_SEED = 16
# Text whose pieces make up one bucket, and the parts in which a task sorts it.
BUCKET_BYTES = 16 << 20
_PARTS = 16
# Text that is cut at once: the work arrays, many times as large, then fit a processor's cache.
_CUT_BYTES = 1 << 18


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; zeros follow the end."""
    w = np.concatenate((data, np.zeros(LENGTH + 8, np.uint8))).astype(np.uint64)
    for step in (1, 2, 4):
        w[:-step] = w[:-step] << np.uint64(8 * step) | w[step:]
    return w


def suffix_order(text: np.ndarray, words: np.ndarray, wanted: np.ndarray | None = None, depth: int = LENGTH) -> np.ndarray:
    """The ``wanted`` places of ``text`` (or all), sorted by at least the first ``depth`` bytes from there on."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    turns = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rising = np.append(text[turns[:-1]] < text[turns[:-1] + 1], False)
    direct = np.repeat(rising, np.diff(turns, prepend=-1))
    induced = ~direct
    if wanted is not None:
        # A wanted place whose order is induced needs its successors, up to the first that is sorted directly.
        before = np.concatenate(([0], np.cumsum(direct)[:-1]))
        latest = np.maximum.accumulate(np.where(wanted, np.arange(n), -1))
        needed = (latest >= 0) & (before[latest] == before)
        direct, induced = direct & needed, induced & needed

    # First stage: suffixes smaller than their successor, eight bytes at a time where still equal.
    order = np.flatnonzero(direct)
    order = order[np.argsort(words[order], kind="stable")]
    fresh = np.append(True, words[order][1:] != words[order][:-1])[:len(order)]
    for at in range(8, depth, 8):
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        tied = np.flatnonzero(tied)
        if not len(tied):
            break
        group, word = np.cumsum(fresh)[tied], words[order[tied] + at]
        by = np.lexsort((word, group))
        order[tied], word = order[tied][by], word[by]
        fresh[tied[1:]] |= word[1:] != word[:-1]

    # Second stage: a suffix greater than its successor follows in the successor's order.
    starts = np.searchsorted(text[order], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if induced[-1]:
        waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for c in range(256):
        new = np.concatenate(waiting[c]) if waiting[c] else np.zeros(0, np.int64)
        done = []
        while len(new):
            done.append(new)
            new = new[new > 0] - 1
            new = new[(text[new] == c) & induced[new]]
        done = np.concatenate((*done, order[starts[c]:starts[c + 1]]))
        out.append(done)
        before = done[done > 0] - 1
        before = before[(text[before] > c) & induced[before]]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        ends = np.cumsum(np.bincount(first, minlength=256))
        for k in np.unique(first):
            waiting[k].append(before[ends[k - 1]:ends[k]])
    out = np.concatenate(out)
    return out if wanted is None else out[wanted[out]]


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate(([False], marks, [False])).astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def cut_pieces(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, key) of the pieces of a block; equal strings lie in pieces of equal key."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    span = LENGTH - _SEED + 1
    words = _words(data)
    least = words[:len(data)] * np.uint64(0x9E3779B97F4A7C15)
    least += words[8:len(data) + 8]
    least ^= least >> np.uint64(32)
    least *= np.uint64(0xC4CEB9FE1A85EC53)
    width = 1
    while width < span:
        step = min(width, span - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    least = least[:n]
    inside = np.zeros(len(data) + 1, np.int64)
    long = np.diff(offsets) >= LENGTH
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - LENGTH + 1] -= 1
    inside = np.cumsum(inside)[:n] > 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    text_starts = offsets[:-1][long]
    new[text_starts] = True
    starts = np.flatnonzero(new)
    stop = inside.copy()
    stop[:-1] &= new[1:] | ~inside[1:]
    return starts, np.flatnonzero(stop) + LENGTH, tb.mix(least[starts])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the values are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of all pieces, one after the other."""
    shift = np.repeat(start - np.concatenate(([0], np.cumsum(length)[:-1])), length)
    return data[np.arange(len(shift)) + shift]


def repeated_ranges(doc: np.ndarray, start: np.ndarray, length: np.ndarray, text: np.ndarray):
    """(doc, start, end) of the strings in these pieces that a piece of a smaller doc also holds."""
    words = _words(text)
    begin = np.concatenate(([0], np.cumsum(length)[:-1])).astype(np.int64)
    whole = np.zeros(len(text) + 1, np.int64)
    np.add.at(whole, begin, 1)
    np.add.at(whole, begin + length - LENGTH + 1, -1)
    order = suffix_order(text, words, np.cumsum(whole[:-1]) > 0)
    equal = np.ones(max(0, len(order) - 1), bool)
    for at in (0, 8, 16, 24, 32, 40, LENGTH - 8):
        where = np.flatnonzero(equal)
        equal[where] = words[order[where] + at] == words[order[where + 1] + at]
    piece = np.repeat(np.arange(len(doc)), length)
    owner = doc[piece[order]]
    first = np.flatnonzero(np.append(True, ~equal)[:len(order)])
    least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(order)))) if len(first) else owner
    gone = np.zeros(len(text), bool)
    gone[order[owner > least]] = True
    low, high = _runs(gone)  # the last places of a piece start no string, so runs stay within pieces
    at = piece[low]
    return doc[at], start[at] + low - begin[at], start[at] + high - 1 - begin[at] + LENGTH


def pieces_of(texts: pa.Table):
    """The texts (doc_id, text) block by block: offsets, bytes, and start, end, key, row and doc_id of all pieces."""
    for batch in tb.blocks(texts.select(["doc_id", "text"]).to_batches(), size=_CUT_BYTES):
        offsets, data = tb.utf8(batch.column("text"))
        start, end, key = cut_pieces(offsets, data)
        row = np.searchsorted(offsets, start, "right") - 1
        yield offsets, data, start, end, key, row, batch.column("doc_id").to_numpy(zero_copy_only=False)[row]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end): byte ranges of ``docs`` that a document of a smaller id also holds."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = -(-total // BUCKET_BYTES) or 1

    def by_bucket(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of sorted keys by their bucket, and where each bucket starts in it."""
        bucket = (key % np.uint64(n_buckets)).astype(np.int64)
        return np.argsort(bucket, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=n_buckets))))

    def short(key: np.ndarray) -> np.ndarray:
        """What tells the keys of one bucket apart, in their order; a rare mix-up only sends a piece too many."""
        return (key >> np.uint64(32)).astype(np.uint32)

    def list_keys(texts: pa.Table) -> pa.Table:
        found = [(key, doc) for *_, key, _, doc in pieces_of(texts)]
        key, doc = (np.concatenate(x) for x in zip(*found))
        by = np.argsort(key)
        key, doc = key[by], doc[by]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        if len(first):
            key, several = key[first], np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
        else:
            several = np.zeros(0, bool)
        order, at = by_bucket(key)
        key, several, block = short(key[order]), several[order], texts.column("block")[0].as_py()
        rows = [(b, block, key[at[b]:at[b + 1]].tobytes(), np.packbits(several[at[b]:at[b + 1]]).tobytes())
                for b in np.flatnonzero(np.diff(at)).tolist()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, key_types)], names=key_names)

    key_names, key_types = ["bucket", "block", "keys", "several"], [pa.int64(), pa.int64(), pa.binary(), pa.binary()]

    def shared_keys(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_py(), np.uint32) for k in table.column("keys")]
        several = [np.unpackbits(np.frombuffer(m.as_py(), np.uint8), count=len(k)).astype(bool)
                   for m, k in zip(table.column("several"), keys)]
        value = np.sort(np.concatenate([*keys, *(k[m] for k, m in zip(keys, several))]))
        value = value[1:][value[1:] == value[:-1]]
        kept = [k[_among(k, value)].tobytes() for k in keys]
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "keys": pa.array(kept, pa.binary())})

    def cut(texts: pa.Table, shared: pa.Table) -> pa.Table:
        known = [np.frombuffer(k.as_py(), np.uint32).astype(np.uint64) << np.uint64(32) | np.uint64(b.as_py())
                 for b, k in zip(shared.column("bucket"), shared.column("keys"))]
        batches = [pa.RecordBatch.from_pylist([], piece_schema)]
        if known:
            batches += cut_shared(texts, np.sort(np.concatenate(known)))
        return pa.Table.from_batches(batches)

    piece_schema = pa.schema([("bucket", pa.int64()), ("size", pa.int64()), ("pieces", pa.binary())])

    def cut_shared(texts: pa.Table, wanted: np.ndarray):
        waiting, size = [], 0
        for offsets, data, start, end, key, row, doc in pieces_of(texts):
            keep = _among(key >> np.uint64(32) << np.uint64(32) | key % np.uint64(n_buckets), wanted)
            start, end, key, row, doc = (x[keep] for x in (start, end, key, row, doc))
            length = end - start
            same = tb.segment_hashes(tb.prefix_hash(data), start, end) + length.astype(np.uint64)
            waiting.append((doc, start - offsets[row], length, key, same, _gather(data, start, length)))
            size += len(data)
            if size >= BUCKET_BYTES // 2:
                yield from pack(*(np.concatenate(x) for x in zip(*waiting)))
                waiting, size = [], 0
        if waiting:
            yield from pack(*(np.concatenate(x) for x in zip(*waiting)))

    def pack(doc, place, length, key, same, text):
        """One row per bucket with its pieces; of equal ones the bytes of the first, and where the others are."""
        by = np.lexsort((doc, same))
        fresh = np.append(True, same[by][1:] != same[by][:-1])[:len(by)]
        least = np.empty_like(doc)
        least[by] = doc[by][np.maximum.accumulate(np.where(fresh, np.arange(len(by)), 0))]
        part = (key % np.uint64(n_buckets)).astype(np.int64) * _PARTS + (key // np.uint64(n_buckets) % np.uint64(_PARTS)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        bounds = np.concatenate(([0], np.cumsum(np.bincount(part, minlength=n_buckets * _PARTS))))
        start = np.cumsum(length) - length
        for bucket in np.flatnonzero(np.diff(bounds[::_PARTS])).tolist():
            own = order[bounds[bucket * _PARTS]:bounds[(bucket + 1) * _PARTS]]
            keep = own[doc[own] == least[own]]
            later = own[doc[own] > least[own]]
            content = pickle.dumps((
                np.searchsorted(part[keep], bucket * _PARTS + np.arange(_PARTS + 1)), doc[keep], place[keep],
                length[keep].astype(np.int32), _gather(text, start[keep], length[keep]),
                doc[later], place[later], length[later].astype(np.int32)), protocol=5)
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int64()), pa.array([len(content)], pa.int64()),
                 pa.array([pa.compress(content, "zstd", asbytes=True)], pa.binary())], names=["bucket", "size", "pieces"])

    def ranges(doc, start, end):
        return pa.table({"doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()), "end": pa.array(end, pa.int64())})

    def compare(table: pa.Table) -> pa.Table:
        blobs = [(b.as_py(), n.as_py()) for b, n in zip(table.column("pieces"), table.column("size"))]
        parts = [pickle.loads(pa.decompress(b, n, "zstd", asbytes=True)) for b, n in blobs]
        out = [ranges(p[5], p[6], p[6] + p[7]) for p in parts]
        ends = [np.concatenate(([0], np.cumsum(p[3], dtype=np.int64))) for p in parts]
        for k in range(_PARTS):
            cut = [slice(p[0][k], p[0][k + 1]) for p in parts]
            doc, start, length = (np.concatenate([p[i][c] for p, c in zip(parts, cut)]) for i in (1, 2, 3))
            text = np.concatenate([p[4][e[c.start]:e[c.stop]] for p, e, c in zip(parts, ends, cut)])
            if len(text):
                out.append(ranges(*repeated_ranges(doc, start, length.astype(np.int64), text)))
        return pa.concat_tables(out)

    # Both uses of the grouped texts read one and the same shuffle.
    texts = (docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
             .select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)).alias("block")))
    shared = (texts.groupBy("block").applyInArrow(list_keys, "bucket long, block long, keys binary, several binary")
              .groupBy("bucket").applyInArrow(shared_keys, "block long, bucket long, keys binary"))
    return (texts.groupBy("block").cogroup(shared.groupBy("block"))
            .applyInArrow(cut, "bucket long, size long, pieces binary")
            .groupBy("bucket").applyInArrow(compare, "doc_id long, start long, end long"))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per row (doc_id, text): n_bytes, the removed ``spans``, and the ``kept`` bytes.

    Rows without an id are compared with nothing.
    """
    spans = (repeated_spans(docs).groupBy(F.col("doc_id").alias("of"))
             .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))

    def apply(batches):
        for batch in batches:
            columns = [[], [], []]
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                data = (text.as_py() or "").encode()
                merged = []
                if ranges.is_valid:
                    flat = ranges.values.flatten()
                    for start, end in sorted(zip(flat[0].to_pylist(), flat[1].to_pylist())):
                        if merged and start <= merged[-1]["end"]:
                            merged[-1]["end"] = max(end, merged[-1]["end"])
                        else:
                            merged.append({"start": start, "end": end})
                edges = [0, *(x for m in merged for x in m.values()), len(data)]
                columns[0].append(len(data))
                columns[1].append(merged)
                columns[2].append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()),
                 pa.array(columns[1], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(columns[2], pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    return (docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "ranges")
            .mapInArrow(apply, "doc_id long, n_bytes long, spans array<struct<start: bigint, end: bigint>>, kept binary"))
