"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are measured in words. Those longer than the longest sequence are cut.
From the longest piece on, each goes to the open sequence that it fills best. If it
fits in none, a new one is opened. How well the waiting pieces could fill it is tried for every
permitted length, and the length with the least cost for each word is taken. In the end each
sequence shrinks to the shortest permitted length that holds its contents.

Documents are packed with their neighbours in the table, some megabytes of text at a
time, so a training order survives and no task holds more than that.

Documents without words (null, empty) have nothing to pack. Every other word is in one sequence.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from slotscope.llm import textblocks as tb

CAPACITIES = (1024, 2048, 4096)
# Words' worth of work that any sequence costs besides its length.
SEQUENCE_COST = 16
# Text that is packed together, and sequences that a task builds before it hands them on.
BLOCK_BYTES = 16 << 20
SEQUENCES_AT_ONCE = 64


def pack(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES, sequence_cost: float = SEQUENCE_COST,
         ) -> list[tuple[int, list[int]]]:
    """(capacity, members) of each sequence; members are indexes of ``lengths``. Sequences and members are in order."""
    capacities = sorted(capacities)
    waiting = Counter(lengths)
    sizes = sorted(waiting)
    gaps: list[int] = []  # of the open sequences, each once
    open_: dict[int, list[list[int]]] = {}

    def cheapest(size: int) -> int:
        best = None
        for capacity in capacities[bisect_left(capacities, size):]:
            gap, at = capacity, len(sizes)
            while (at := bisect_right(sizes, gap, 0, at)) > 0:
                gap -= min(waiting[sizes[at - 1]], gap // sizes[at - 1]) * sizes[at - 1]
                at -= 1
            cost = (capacity + sequence_cost) / (capacity - gap)
            if best is None or cost <= best[0]:
                best = cost, capacity
        return best[1]

    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size = lengths[i]
        at = bisect_left(gaps, size)
        if at < len(gaps):
            gap = gaps[at]
            members = open_[gap].pop()
            if not open_[gap]:
                del gaps[at], open_[gap]
        else:
            gap, members = cheapest(size), []
        waiting[size] -= 1
        if not waiting[size]:
            sizes.pop()  # pieces come from the longest on
        members.append(i)
        if gap - size not in open_:
            insort(gaps, gap - size)
        open_.setdefault(gap - size, []).append(members)
    done = [sorted(members) for group in open_.values() for members in group]
    return [(capacities[bisect_left(capacities, sum(lengths[i] for i in members))], members) for members in sorted(done)]


def in_written_order(docs: DataFrame) -> DataFrame:
    """The rows of a Parquet table in the order in which Spark wrote them; reading alone takes large files first.

    Tables that don't come from files stay as they are."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    try:
        placed = docs.select("*", F.struct(part, "_metadata.file_name", "_metadata.row_index").alias("_place"))
    except AnalysisException:
        return docs
    return placed.orderBy("_place").select(docs.columns)


def _pieces(batch: pa.RecordBatch, longest: int) -> tuple[np.ndarray, ...]:
    """Row, first word, number of words and byte range of each piece of at most ``longest`` words.

    Words are looked up in small blocks, and only the ends of the pieces are kept."""
    parts, rows, before = [], 0, 0
    for block in tb.blocks([batch]):
        offsets, data = tb.utf8(block.column("text"))
        found = tb.segments(offsets, tb.NOT_BLANK[data])
        n_words = np.diff(found.first)
        n_pieces = -(-n_words // longest)
        row = np.repeat(np.arange(len(block)), n_pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * longest
        length = np.minimum(n_words[row] - start, longest)
        at = found.first[row] + start
        parts.append((row + rows, start, length, found.starts[at] + before, found.ends[at + length - 1] + before))
        rows, before = rows + len(block), before + len(data)
    return tuple(np.concatenate(column) for column in zip(*parts))


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, sequence_cost: float = SEQUENCE_COST) -> DataFrame:
    """One row per sequence of the documents (doc_id, text).

    ``pieces`` names the documents, and the words of each, that the sequence holds in
    turn, and ``text`` joins them by line ends.
    """
    longest = max(capacities)

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in tb.blocks(batches, size=BLOCK_BYTES):
            row, start, length, begin, end = _pieces(batch, longest)
            ids, raw = batch.column("doc_id").to_pylist(), memoryview(tb.utf8(batch.column("text"))[1])
            sequences = pack(length.tolist(), capacities, sequence_cost)
            for k in range(0, len(sequences), SEQUENCES_AT_ONCE):
                part = sequences[k:k + SEQUENCES_AT_ONCE]
                yield pa.RecordBatch.from_arrays([
                    pa.array([number + i for i in range(len(part))], pa.int64()),
                    pa.array([c for c, _ in part], pa.int32()),
                    pa.array([int(length[m].sum()) for _, m in part], pa.int32()),
                    pa.array([[{"doc_id": ids[row[i]], "first_word": int(start[i]), "n_words": int(length[i])} for i in m]
                              for _, m in part], pa.list_(pa.struct([("doc_id", pa.int64()), ("first_word", pa.int64()),
                                                                     ("n_words", pa.int64())]))),
                    pa.array([b"\n".join(raw[begin[i]:end[i]] for i in m) for _, m in part], pa.string()),
                ], names=["sequence_id", "capacity", "n_words", "pieces", "text"])
                number += len(part)

    return docs.select("doc_id", "text").mapInArrow(
        run, "sequence_id long, capacity int, n_words int, "
             "pieces array<struct<doc_id: bigint, first_word: bigint, n_words: bigint>>, text string")
