"""Runs of text units that repeat across a corpus, and the removal of their later copies.

A unit is a line or a sentence. Units without words are passed over. A run
counts when it has ``min_units`` units and ``min_words`` words. Every longer
repeated run is a union of shortest such runs, one from each first unit on and
one up to each last unit, so only those are hashed and compared.

Of equal runs, the first in the order of document id and place stays. Rows that
are equal in id and text count as one document. Null text stays null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from slotscope.llm import textblocks as tb


def shortest_runs(n_words: np.ndarray, row: np.ndarray, min_units: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, last) units of the shortest runs within one row that have enough units and words."""
    n = len(n_words)
    total = np.concatenate(([0], np.cumsum(n_words)))
    unit = np.arange(n)
    ends = np.maximum(np.searchsorted(total, total[:-1] + min_words, "left") - 1, unit + min_units - 1)
    starts = np.minimum(np.searchsorted(total, total[1:] - min_words, "right") - 1, unit - min_units + 1)
    first, last = np.concatenate((unit, starts)), np.concatenate((ends, unit))
    ok = (first >= 0) & (last < n)
    first, last = first[ok], last[ok]
    ok = row[first] == row[last]
    pairs = np.unique(first[ok] * np.int64(max(n, 1)) + last[ok])
    return pairs // max(n, 1), pairs % max(n, 1)


def name_runs(ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Names of runs of units, equal for equal sequences of unit ids.

    Prefix doubling: round k names the runs of 2**k units by the names of their
    halves. A run of any length is then named by two such runs that cover it.
    """
    length = last - first + 1
    names = np.zeros(len(first), np.uint64)
    level, size = ids, 1
    while len(level) and size <= length.max(initial=0):
        due = (length >= size) & (length < 2 * size)
        names[due] = tb.mix(tb.mix(level[first[due]] + length[due].astype(np.uint64)) ^ level[last[due] - size + 1])
        level = tb.mix(tb.mix(level[:-size]) + level[size:]) if len(level) > size else level[:0]
        size *= 2
    return names


def with_key(docs: DataFrame) -> DataFrame:
    """(row, key): the whole row, and the id and text hash that tell documents apart."""
    return docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key"))


def hashed_runs(docs: DataFrame, units, min_units: int, min_words: int) -> DataFrame:
    """(doc_id, version, start, end, name) of the shortest runs of each text, as byte ranges.

    ``units(offsets, data)`` splits a batch's texts into segments.
    """
    def runs(batches):
        for batch in tb.blocks(batches):
            offsets, data = tb.utf8(batch.column("text"))
            found = units(offsets, data)
            inside = tb.segments(offsets, tb.NOT_BLANK[data])
            n_words = np.searchsorted(inside.starts, found.ends) - np.searchsorted(inside.starts, found.starts)
            full = np.flatnonzero(n_words > 0)
            # Units are told apart by their text without the blanks around it.
            begin = inside.starts[np.searchsorted(inside.starts, found.starts[full])]
            end = np.minimum(inside.ends[np.searchsorted(inside.starts, found.ends[full]) - 1], found.ends[full])
            ids, row = tb.segment_hashes(tb.prefix_hash(data), begin, end), found.row[full]
            first, last = shortest_runs(n_words[full], row, min_units, min_words)
            names, where = name_runs(ids, first, last), row[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(where)), batch.column("version").take(pa.array(where)),
                 pa.array(found.starts[full][first] - offsets[where]), pa.array(found.ends[full][last] - offsets[where]),
                 pa.array(names.view(np.int64))], names=["doc_id", "version", "start", "end", "name"])

    return (docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
            .mapInArrow(runs, "doc_id long, version long, start long, end long, name long"))


def later_copies(runs: DataFrame) -> DataFrame:
    """The runs that aren't the first of their name, as byte ranges by document key."""
    runs = runs.checkpoint()
    place = F.struct("doc_id", "version", "start")
    first = (runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first != last").select("name", "first").checkpoint())
    return (runs.join(first, "name").where(place != F.col("first"))
            .groupBy(F.struct("doc_id", "version").alias("key"))
            .agg(F.collect_set(F.struct("start", "end")).alias("cuts")))


def cut_text(text: Column, cuts: Column) -> Column:
    """The text without the given byte ranges, and how many bytes went."""
    @F.udf("text string, removed_bytes long, removed_runs int")
    def cut(value, ranges):
        if value is None or not ranges:
            return value, 0, 0
        data, kept, at, runs, removed = value.encode(), [], 0, 0, 0
        for start, end in sorted(ranges):
            if end <= at and runs:
                continue
            if start > at or not runs:
                runs += 1
                kept.append(data[at:start])
            removed += end - max(at, start)
            at = end
        return b"".join((*kept, data[at:])).decode(), removed, runs

    return cut(text, cuts)


def without_later_copies(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """(row, removed_bytes, removed_runs): every row of ``docs`` with the later copies cut from its text."""
    keyed, cuts = with_key(docs), later_copies(runs).withColumnRenamed("key", "at")
    return (keyed.join(cuts, F.col("key").eqNullSafe(F.col("at")), "left")
            .withColumn("cut", cut_text(F.col("row.text"), F.col("cuts")))
            .select(F.col("row").withField("text", F.col("cut.text")).alias("row"),
                    F.col("cut.removed_bytes").alias("removed_bytes"), F.col("cut.removed_runs").alias("removed_runs")))
