"""Near-duplicate documents by order MinHash and banded alignment.

Texts are compared as sequences of normalised words (lower case, letters and
digits). Every run of three words gets the number of its occurrence. Each of
``SKETCHES`` hash functions picks the two runs with the least values and keeps
them in the order of the text, so a match speaks for edit similarity and not just
for shared words. Documents that share such a pair are aligned, and those
whose edit similarity reaches ``SIMILARITY`` are linked.

Equal word sequences are one node from the start. Of up to ``SMALL_GROUP`` documents with
a common pair, each is aligned with each. In a larger group all are first aligned with one
leader, another for each pair, which joins the copies of a text with work that grows with the
group and not with its square. Where this leaves a large group in several parts, each
document still meets each of the other parts. Word counts rule out most of these pairs,
and only pairs that can't be alike, so no link is lost. The rest are aligned, unless other links
join them already.

Documents without words (null, empty, marks only) are never linked. Rows that share an id
count as one document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from slotscope.llm import textblocks as tb
from slotscope.llm.components import connected_components

SHINGLE_WORDS = 3
SIMILARITY = 0.8
RECALL = 0.99
SMALL_GROUP = 16
COUNTERS = 512  # classes of words that are counted
# Documents of a large group that are compared at once, and bytes of their texts.
CELL_ROWS = 4096
CELL_BYTES = 16 << 20
PAIRS_PER_TASK = 10_000
BLOCK_BYTES = 4 << 20  # texts of a block; those of two blocks are in memory at once


def sketches_for(similarity: float, recall: float = RECALL) -> int:
    """Hash functions needed for two texts of this similarity to share a pair with probability ``recall``.

    Scattered changes of single words leave a run whole with probability similarity**SHINGLE_WORDS.
    A hash function picks the same pair if both its runs are among the shared ones.
    """
    whole = similarity ** SHINGLE_WORDS
    return math.ceil(math.log(1 - recall) / math.log1p(-min((whole / (2 - whole)) ** 2, recall)))


SKETCHES = sketches_for(SIMILARITY)


def _normal_words(texts: pa.Array) -> tuple[tb.Segments, np.ndarray]:
    return tb.words(*tb.utf8(pc.utf8_lower(texts)), tb.ALNUM)


def _occurrences(key: np.ndarray) -> np.ndarray:
    """How many equal keys stand before each one."""
    order = np.argsort(key, kind="stable")
    fresh = np.append(True, key[order][1:] != key[order][:-1])[:len(key)]
    start = np.flatnonzero(fresh)
    out = np.empty(len(key), np.int64)
    out[order] = np.arange(len(key)) - np.repeat(start, np.diff(np.append(start, len(key))))
    return out


def _labels(found: tb.Segments, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of a batch with the number of its occurrence, hashed, and its row."""
    runs, at = tb.windows(hashes, found.row, SHINGLE_WORDS)
    row = found.row[at]
    return tb.mix(runs + _occurrences(tb.mix(runs ^ tb.mix(row.astype(np.uint64)))).astype(np.uint64)), row


def _ordered_pairs(label: np.ndarray, row: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """``pairs`` (texts x sketches) with the ordered pairs of all texts that have runs."""
    n_runs = np.bincount(row, minlength=len(pairs))
    full = np.flatnonzero(n_runs > 0)
    if len(full):
        first = (np.cumsum(n_runs) - n_runs)[full]
        for k in range(pairs.shape[1]):
            value = label * np.uint64((0x9E3779B97F4A7C15 + 2 * k * 0x632BE59BD9B4E019) % (1 << 64))
            value ^= value >> np.uint64(32)
            picked = []
            for _ in range(2):
                least = np.minimum.reduceat(value, first)
                hit = np.flatnonzero(value == np.repeat(least, n_runs[full]))
                hit = hit[np.unique(row[hit], return_index=True)[1]]
                picked.append(hit)
                value[hit] = np.uint64(0xFFFFFFFFFFFFFFFF)
            early, late = np.minimum(*picked), np.maximum(*picked)
            pairs[full, k] = tb.mix(tb.mix(label[early]) + label[late] + np.uint64(k))
    return pairs


def sketch(texts: pa.Array, n_sketches: int = SKETCHES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: hash of its word sequence, number of words, and its ordered pairs.

    A text of fewer words than a run has is a single run.
    """
    found, hashes = _normal_words(texts)
    n_words = np.diff(found.first)
    place = np.arange(len(hashes)) - found.first[found.row]
    whole = tb.mix(np.diff(np.append(np.uint64(0), np.cumsum(
        tb.mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))))[found.first])
        + n_words.astype(np.uint64))
    return whole, n_words, _ordered_pairs(*_labels(found, hashes), np.repeat(whole[:, None], n_sketches, 1))


def edit_distance_within(a: np.ndarray, b: np.ndarray, limit: int) -> int:
    """Edit distance of two sequences if it is at most ``limit``, else a greater number.

    Only the cells within ``limit`` of the diagonal are computed. A column of the
    alignment is a band of bits that say where the distance rises or falls from
    one cell to the next, and the band moves down by one cell with each column.
    """
    if len(a) < len(b):
        a, b = b, a
    for _ in range(2):  # equal beginnings, then equal ends, cost nothing
        differ = np.flatnonzero(a[:len(b)] != b)
        equal = int(differ[0]) if len(differ) else len(b)
        a, b = a[equal:][::-1], b[equal:][::-1]
    n, m, k = len(a), len(b), min(limit, len(a))
    if n - m > limit or not m:
        return n
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    band = (1 << 2 * k + 1) - 1
    rises, falls, distance = band >> k << k, 0, k
    for j, word in enumerate(b.tolist(), 1):
        top = j - k - 1  # place in a of the band's first cell
        match = places.get(word, 0)
        match = (match >> top if top >= 0 else match << -top) & band
        level = ((((match & rises) + rises) ^ rises) | match | falls) & band
        right_rises = (falls | ~(level | rises)) & band
        right_falls = level & rises
        if j <= n - k:  # down the last diagonal of the band, then along the last word of a
            distance += not level >> 2 * k & 1
        else:
            bit = n - j + k
            distance += (right_rises >> bit & 1) - (right_falls >> bit & 1)
        if distance > limit + m - max(j, n - k):
            return distance
        rises = (right_falls | ~(level >> 1 | right_rises)) & band
        falls = level >> 1 & right_rises
    return distance


def alike(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the edit similarity of two word sequences reaches ``similarity``."""
    longest = max(len(a), len(b))
    limit = int(longest * (1 - similarity) + 1e-9)
    if longest - min(len(a), len(b)) > limit:
        return False
    shared = (Counter(a.tolist()) & Counter(b.tolist())).total()
    return longest - shared <= limit and edit_distance_within(a, b, limit) <= limit


def _word_lists(texts: pa.Table) -> list[np.ndarray]:
    """The hashed words of each row's text."""
    out: list[np.ndarray] = []
    for batch in tb.blocks(texts.select(["text"]).to_batches()):
        found, hashes = _normal_words(batch.column("text"))
        out += np.split(hashes, found.first[1:-1])
    return out


def _enough_in_common(words: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of texts, in the order of ``left``, have enough common words to be alike."""
    size = np.array([len(w) for w in words])
    longest = np.maximum(size[left], size[right])
    hashes, row = np.concatenate(words), np.repeat(np.arange(len(words)), size)
    again = _occurrences(tb.mix(hashes ^ tb.mix(row.astype(np.uint64)))).astype(np.uint64)
    code = np.unique(tb.mix(hashes + again), return_inverse=True)[1]
    codes = np.split(code, np.cumsum(size)[:-1])
    mine, common, last = np.zeros(len(code), bool), np.empty(len(left), np.int64), left[0]
    for k, (i, j) in enumerate(zip(left.tolist(), right.tolist())):
        if i != last or not k:
            mine[codes[last]] = False
            mine[codes[i]], last = True, i
        common[k] = np.count_nonzero(mine[codes[j]])
    return common >= longest - (longest * (1 - similarity) + 1e-9).astype(np.int64)


def _joining(a: list[int], b: list[int], linked: Callable[[int], bool]) -> np.ndarray:
    """Places of links that join all of the linked pairs (a, b); pairs that are joined already aren't asked for."""
    above = {node: node for node in (*a, *b)}

    def top(node: int) -> int:
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    keep = []
    for k, ends in enumerate(zip(a, b)):
        top_a, top_b = map(top, ends)
        if top_a != top_b and linked(k):
            above[top_a] = top_b
            keep.append(k)
    return np.array(keep, np.int64)


def _pair_lists(pairs: np.ndarray) -> pa.Array:
    ends = np.arange(len(pairs) + 1, dtype=np.int32) * pairs.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs.view(np.int64).ravel()))


def _each_with_each(members: DataFrame) -> DataFrame:
    """(a, b) for all documents of the small groups (key, id, n_words)."""
    groups = members.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("id", "n_words"))).alias("m"))
    return (groups.select("m", F.posexplode("m").alias("place", "one"))
            .select("one", F.explode(F.slice("m", F.col("place") + 2, SMALL_GROUP)).alias("other"))
            .select(F.col("one.id").alias("a"), F.col("other.id").alias("b"),
                    F.col("one.n_words").alias("words_a"), F.col("other.n_words").alias("words_b")))


def _links(candidates: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all of the candidates (a, b, words_a, words_b) that are alike.

    Lengths too unlike rule a pair out without its texts. The documents are dealt to blocks, and the pairs
    between two blocks are aligned together. So a text is sent once for each block that it has partners in, not
    once for each partner, and documents that are already joined there need no alignment."""
    def align(pairs: pa.Table, documents: pa.Table) -> pa.Table:
        words: dict[int, list[np.ndarray]] = {}
        for doc, own in zip(documents.column("doc_id").to_pylist(), _word_lists(documents)):
            known = words.setdefault(doc, [])
            if not any(np.array_equal(own, other) for other in known):
                known.append(own)
        a, b = pairs.column("a").to_pylist(), pairs.column("b").to_pylist()
        keep = _joining(a, b, lambda k: any(alike(x, y, similarity) for x in words[a[k]] for y in words[b[k]]))
        return pairs.select(["a", "b"]).take(pa.array(keep))

    longest, shortest = F.greatest("words_a", "words_b"), F.least("words_a", "words_b")
    candidates = candidates.where(longest - shortest <= longest * (1 - similarity) + 1e-9).select("a", "b").distinct().checkpoint()
    ends = candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = texts.join(ends, "doc_id", "left_semi").checkpoint()
    tasks = 1 + candidates.count() // PAIRS_PER_TASK  # the pairs are few bytes but much work
    size = needed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1 + size // BLOCK_BYTES, math.isqrt(4 * tasks))
    block_a, block_b = (F.pmod(F.xxhash64(c), F.lit(blocks)) for c in ("a", "b"))
    pairs = candidates.select("a", "b", F.least(block_a, block_b).alias("block"), F.greatest(block_a, block_b).alias("other"))
    documents = (pairs.select(F.col("block").alias("home"), F.col("other").alias("away"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
                 .join(needed, "doc_id").repartition(tasks, "home", "away").groupBy("home", "away"))
    pairs = pairs.repartition(tasks, "block", "other").groupBy("block", "other")
    return pairs.cogroup(documents).applyInArrow(align, "a long, b long").checkpoint()


def _word_counts(texts: DataFrame) -> DataFrame:
    """(id, text, counts): how many words of each text (doc_id, text) fall in each of ``COUNTERS`` classes, a byte for each."""
    def count(batches):
        for batch in tb.blocks(batches):
            found, hashes = _normal_words(batch.column("text"))
            again = _occurrences(tb.mix(hashes ^ tb.mix(found.row.astype(np.uint64)))).astype(np.uint64)
            at = found.row * COUNTERS + (tb.mix(hashes + again) % np.uint64(COUNTERS)).astype(np.int64)
            counts = np.minimum(np.bincount(at, minlength=len(batch) * COUNTERS), 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array([row.tobytes() for row in counts.reshape(-1, COUNTERS)], pa.binary())],
                names=["id", "text", "counts"])

    return texts.select("doc_id", "text").mapInArrow(count, "id long, text string, counts binary")


def may_be_alike(counts: np.ndarray, n_words: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows, one of ``left`` and one of ``right``, whose word counts leave room for enough common words.

    Texts have at most as many words in common as the lesser counts add up to. The
    product of the roots is never less than the lesser count, and is quick to sum for all pairs.
    """
    over = n_words - counts.sum(1, dtype=np.int64)  # words beyond the greatest count that a byte holds
    roots = np.sqrt(counts.astype(np.float32))
    others, found = roots[right].T, [(left[:0], right[:0])]
    for start in range(0, len(left), 256):  # so many rows of the table of all pairs are in memory
        some = left[start:start + 256]
        needed = np.maximum(n_words[some][:, None], n_words[right]) * (similarity - 1e-4) - np.minimum(over[some][:, None], over[right])
        i, j = np.nonzero(roots[some] @ others >= needed)
        for k in range(0, len(i), 4096):
            a, b = i[k:k + 4096], j[k:k + 4096]
            keep = np.minimum(counts[some[a]], counts[right[b]]).sum(1, dtype=np.int64) >= needed[a, b]
            found.append((some[a[keep]], right[b[keep]]))
    return tuple(np.concatenate(ends) for ends in zip(*found))


def _meetings(members: DataFrame, similarity: float) -> DataFrame:
    """The members (key, id, root, n_words, bytes) with the cells that they are in and the two cells that meet.

    A group that can be compared at once is one cell, so each member is there once. The documents of others are dealt
    to cells by length, such that alike ones are in the same or in neighbouring bands, and each two cells that can hold
    alike documents meet."""
    n_cells = F.ceil(F.greatest(F.count("*") / CELL_ROWS, F.sum("bytes") / CELL_BYTES))
    band = F.when(F.col("whole") > 1, F.floor(F.log("n_words") / -math.log(similarity * 0.999))).otherwise(0)
    banded = members.join(members.groupBy("key").agg(n_cells.alias("whole")), "key").withColumn("band", band)
    sizes = banded.groupBy("key", "band").agg(n_cells.alias("cells"))
    cell = lambda number: F.shiftleft(F.col("band").cast("long"), 32) + number
    cells = sizes.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias("number"), "band", "cells")
    cells = cells.select("key", cell(F.col("number")).alias("cell_a"))
    pairs = (cells.join(cells.withColumnRenamed("cell_a", "cell_b"), "key")
             .where((F.col("cell_a") <= F.col("cell_b")) & (F.shiftright("cell_b", 32) - F.shiftright("cell_a", 32) <= 1))
             .select("*", F.explode(F.array_distinct(F.array("cell_a", "cell_b"))).alias("cell")))
    return (banded.join(sizes, ["key", "band"])
            .select("key", "id", "root", "n_words", cell(F.pmod(F.xxhash64("id"), "cells")).alias("cell")).join(pairs, ["key", "cell"]))


def _across_parts(members: DataFrame, texts: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all alike documents of one key (key, id, root, n_words, bytes) with different roots.

    Texts are sent to where their cells meet, and only links leave it.
    Two documents are compared at the first of their ``sketches`` (id, pairs) that is the same."""
    def compare(rows: pa.Table) -> pa.Table:
        key, ids, root, n_words, cell, cell_a, cell_b = (
            rows.column(c).to_numpy() for c in ("key", "id", "root", "n_words", "cell", "cell_a", "cell_b"))
        counts = tb.utf8(rows.column("counts").combine_chunks())[1].reshape(-1, COUNTERS)
        i, j = may_be_alike(counts, n_words, np.flatnonzero(cell == cell_a), np.flatnonzero(cell == cell_b), similarity)
        wanted = (root[i] != root[j]) & ((cell_a[i] != cell_b[i]) | (i < j))
        i, j = i[wanted], j[wanted]
        pairs = pc.list_flatten(rows.column("pairs")).to_numpy().reshape(len(rows), -1)
        first = np.zeros(len(i), bool)
        for k in range(0, len(i), 4096):
            one = pairs[i[k:k + 4096]]
            common = (one == pairs[j[k:k + 4096]]).argmax(1)
            first[k:k + 4096] = one[np.arange(len(one)), common] == key[0]
        i, j = i[first], j[first]
        if not len(i):
            return pa.table({"a": ids[:0], "b": ids[:0]})
        needed, place = np.unique(np.concatenate([i, j]), return_inverse=True)
        words = _word_lists(rows.take(pa.array(needed)))
        left, right = place[:len(i)], place[len(i):]
        enough = _enough_in_common(words, left, right, similarity)
        i, j, left, right = (x[enough] for x in (i, j, left, right))
        keep = _joining(root[i].tolist(), root[j].tolist(), lambda k: alike(words[left[k]], words[right[k]], similarity))
        return pa.table({"a": ids[i[keep]], "b": ids[j[keep]]})

    texts = texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").distinct().checkpoint()
    return (_meetings(members, similarity).join(_word_counts(texts).join(sketches, "id"), "id")
            .groupBy("key", "cell_a", "cell_b").applyInArrow(compare, "a long, b long").checkpoint())


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, n_sketches: int | None = None) -> DataFrame:
    """(doc_id, group_id) for each row: the least doc_id that links of alike documents lead to."""
    n_sketches = n_sketches or sketches_for(similarity)

    def sketches(batches):
        for batch in tb.blocks(batches):
            whole, n_words, pairs = sketch(batch.column("text"), n_sketches)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.if_else(pa.array(n_words > 0), pa.array(whole.view(np.int64)), None),
                 pa.array(n_words), pc.binary_length(batch.column("text")), _pair_lists(pairs)],
                names=["doc_id", "content", "n_words", "bytes", "pairs"])

    texts = docs.select("doc_id", "text")
    sketched = texts.mapInArrow(sketches, "doc_id long, content long, n_words long, bytes int, pairs array<long>").checkpoint()
    nodes = (sketched.where("content is not null").groupBy("content")
             .agg(F.min("doc_id").alias("id"), F.min("n_words").alias("n_words"), F.max("bytes").alias("bytes"), F.min("pairs").alias("pairs")).checkpoint())
    keys = nodes.select("id", "n_words", "bytes", F.explode(F.array_distinct("pairs")).alias("key"))
    first = F.min(F.col("id").bitwiseXOR(F.col("key"))).bitwiseXOR(F.col("key"))  # in an order of the key's own
    groups = keys.groupBy("key").agg(first.alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = keys.join(groups, "key").checkpoint()
    large = members.where(F.col("n") > SMALL_GROUP)
    leaders = large.where("id = leader").select("key", F.col("n_words").alias("words_a"))
    led = (large.where("id != leader").join(leaders, "key")
           .select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b"), "words_a", F.col("n_words").alias("words_b")))
    links = _links(_each_with_each(members.where(F.col("n") <= SMALL_GROUP)).unionByName(led), texts, similarity)
    roots = connected_components(links).checkpoint()

    parts = large.join(roots, "id", "left").select("key", "id", "n_words", "bytes", F.coalesce("root", "id").alias("root"))
    split = parts.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    mixed = parts.join(split, "key", "left_semi").checkpoint()
    if not mixed.isEmpty():
        links = links.unionByName(_across_parts(mixed, texts, nodes.select("id", "pairs"), similarity))
        roots = connected_components(links)
    grouped = (nodes.select("content", "id").join(roots, "id", "left")
               .select("content", F.coalesce("root", "id").alias("root")))
    return (sketched.select("doc_id", "content").join(grouped, "content", "left")
            .select("doc_id", F.coalesce("root", "doc_id").alias("group_id")))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without those that are alike to one of a smaller id."""
    later = near_duplicate_groups(docs, similarity).where("doc_id != group_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
