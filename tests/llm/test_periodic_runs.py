from __future__ import annotations

import random
import re

import numpy as np

from slotscope.llm import periodic_runs, textblocks as tb
from tests.llm.conftest import ODD_TEXTS, prose


def smallest_period(words):
    fail, k = [0] * len(words), 0
    for i in range(1, len(words)):
        while k and words[i] != words[k]:
            k = fail[k - 1]
        k += words[i] == words[k]
        fail[i] = k
    return len(words) - fail[-1]


def runs_by_comparing(words):
    """Every run, by comparing all words at every distance."""
    out = []
    for p in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - p + 1):
            if i < len(words) - p and words[i] == words[i + p]:
                start = i if start is None else start
            elif start is not None:
                length = i + p - start
                if length >= max(24, 3 * p) and smallest_period(words[start:start + length]) == p:
                    out.append((start, length, p))
                start = None
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapse_by_hand(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts():
    """Made-up texts with periods of every kind: planted, nested, broken, neighbouring, of few different words."""
    rng = random.Random(5)
    texts = []
    for k in range(160):
        words = []
        while len(words) < rng.choice((30, 90, 400)):
            unit = [rng.choice("abcdefgh"[:rng.choice((1, 2, 8))]) for _ in range(rng.choice((1, 2, 3, 7, 8, 9, 12, 13, 17, 25, 33, 40)))]
            if rng.random() < 0.3:
                unit = unit * 3 + ["x"]
            words += (unit * rng.choice((1, 2, 3, 4, 9)))[:rng.randrange(1, 200)]
            if rng.random() < 0.5:
                words += prose(k, rng.randrange(5))
        texts.append(words)
    for p in range(1, 70):  # exactly three periods, at every offset from a block's place
        texts.append(prose(p, p % 19) + prose(100 + p, p) * max(3, -(-24 // p)) + prose(200 + p, 9))
    a = "a"
    for _ in range(8):
        a += a.translate({97: "b", 98: "a"})
    texts.append(list(a))
    return texts


def test_runs_equal_comparing_all_words(spark, table):
    texts = made_texts()
    docs = table([(i, "\n ".join(words) + " \t") for i, words in enumerate(texts)])
    found = 0
    for r in periodic_runs.collapse_runs(docs).collect():
        words = texts[r.doc_id]
        expected = runs_by_comparing(words)
        assert [tuple(x) for x in r.runs] == expected and r.n_words == len(words)
        assert r.collapsed == collapse_by_hand(words, expected)
        found += len(expected)
    assert found > 200


def test_range_successor_equals_plain_search():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 64, 300):
        values = rng.permutation(n)
        tree = periodic_runs.WaveletTree(values)
        a, b = np.sort(rng.integers(0, n + 1, (2, 500)), axis=0)
        least = rng.integers(0, n, 500)
        expected = [min((v for v in values[i:j] if v >= x), default=-1) for i, j, x in zip(a, b, least)]
        assert tree.successor(a, b, least).tolist() == expected


def test_odd_rows_and_long_texts(table):
    long = " ".join(["tick tock"] * 400_000)
    rows = list(enumerate(ODD_TEXTS)) + [(3, "a"), (50, long), (51, "tick tock " * 11 + "tick tock")]
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
                  for r in periodic_runs.collapse_runs(table(rows)).collect()), key=str)
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows[:-2]]
    expected = [(i, len(w), [], " ".join(w)) for i, w in words]
    expected += [(50, 800_000, [(0, 800_000, 2)], "tick tock"), (51, 24, [(0, 24, 2)], "tick tock")]
    assert got == sorted(expected, key=str)
    assert periodic_runs.collapse_runs(table([])).count() == 0


def test_texts_of_one_batch_stay_apart():
    hashes = tb.mix(np.array([7] * 40, np.uint64))
    start, _, _ = periodic_runs.find_runs(hashes, np.repeat([0, 1], 20), np.array([0, 20, 40]))
    assert not len(start)
