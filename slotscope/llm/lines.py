"""Line dedup: runs of lines that stand earlier in the corpus are deleted.

The lines of each text are a sequence of line ids. Prefix doubling ranks the
suffixes of these sequences by ever longer prefixes. Suffixes of equal rank form
an interval of the suffix array whose common prefix has at least that length.
All but the first member of such an interval are later copies, and their lines
go. Suffixes are told apart up to the length from which a run counts; the lines
of longer runs are the union of those, so deeper ranks would delete no others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from slotscope.llm import repeats, textblocks as tb

# A run counts from so many words on, in however many lines.
MIN_WORDS = 5


def _lines(offsets: np.ndarray, data: np.ndarray) -> tb.Segments:
    """Lines with the line break that ends them."""
    found = tb.segments(offsets, data != 10)
    ends = np.minimum(found.ends + 1, offsets[found.row + 1])
    return tb.Segments(found.starts, ends, found.row, found.first)


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the later copies of repeated line runs cut from the texts.

    Adds ``removed_bytes`` and ``removed_runs`` (maximal runs of deleted lines) in
    a struct column ``row`` beside them: (row, removed_bytes, removed_runs).
    """
    return repeats.without_later_copies(docs, repeats.hashed_runs(docs, _lines, 1, min_words))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with their columns; those of which no word is left go, empty ones stay."""
    left = F.length(F.regexp_replace("row.text", r"[\x20\x09-\x0D]+", "")) > 0
    return (delete_repeated_lines(docs, min_words)
            .where((F.col("removed_bytes") == 0) | left).select("row.*"))
