"""Substring dedup by sliding sentence spans.

Runs of consecutive sentences are hashed from every sentence on and joined
across the corpus. Sentences that lie in a span which stands earlier are removed.

A sentence ends with a full stop, question or exclamation mark before a blank,
or with its line. A capital letter after a blank also opens one, as passages
pasted into scraped text often follow words without a full stop.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from slotscope.llm import repeats, textblocks as tb

MIN_SENTENCES = 2
MIN_WORDS = 10


def _sentences(offsets: np.ndarray, data: np.ndarray) -> tb.Segments:
    """Sentences that together cover every byte of the texts."""
    n = len(data)
    if not n:
        return tb.segments(offsets, np.zeros(0, bool))
    blank = ~tb.NOT_BLANK[data]
    opens = np.zeros(n, bool)
    stops = np.isin(data, np.frombuffer(b".!?", np.uint8))
    before, after = data[:-1], data[1:]
    # Capitals: A to Z, and the two-byte ones of Latin-1 (C3 80 to C3 9E).
    capital = (data >= 65) & (data <= 90)
    capital[:-1] |= (before == 0xC3) & (after >= 0x80) & (after <= 0x9E)
    opens[1:] = ~blank[1:] & blank[:-1] & capital[1:]
    opens[1:] |= before == 10
    opens[2:] |= ~blank[2:] & blank[1:-1] & stops[:-2]
    full = offsets[:-1] < offsets[1:]
    opens[offsets[:-1][full]] = True
    starts = np.flatnonzero(opens)
    first = np.searchsorted(starts, offsets)
    return tb.Segments(starts, np.append(starts[1:], n), np.repeat(np.arange(len(first) - 1), np.diff(first)), first)


def remove_repeated_spans(docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """(row, removed_bytes, removed_runs): ``docs`` without sentences covered by a later copy of a span."""
    return repeats.without_later_copies(docs, repeats.hashed_runs(docs, _sentences, min_sentences, min_words))
