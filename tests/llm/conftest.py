"""Small made-up corpora for the operator tests."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \n\t ", "a", "...", "One line.\nOne line.\n\nOne line.", "x" * 5000, "é ü 漢字   ñ", "a\0b"]


def prose(seed: int, n: int, vocabulary: int = 4000) -> list[str]:
    """n made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(1 + w % 3)) + str(w % 7)
            for w in (rng.randrange(vocabulary) for _ in range(n))]


@pytest.fixture(scope="session")
def table(spark):
    """A documents table of (doc_id, text) pairs, with columns whose names operators might use themselves."""
    def make(pairs, lang="en", source="s"):
        rows = [(i, t, lang, source, None, 7, "x") for i, t in pairs]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                           "start int, key string")
    return make
