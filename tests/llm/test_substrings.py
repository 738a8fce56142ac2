from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from slotscope.llm import substrings
from tests.llm.conftest import ODD_TEXTS, prose


def test_suffix_order_equals_plain_sort():
    rng = random.Random(1)
    for _ in range(300):
        text = bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randrange(1, 120)))
        if rng.random() < 0.5:
            text = text[:20] * 6
        data = np.frombuffer(text, np.uint8)
        got = substrings.suffix_order(data, substrings._words(data)).tolist()
        key = lambda i: text[i:i + 50].ljust(50, b"\0")
        assert sorted(got) == list(range(len(text))) and [key(i) for i in got] == sorted(map(key, got))
        wanted = np.array([rng.random() < 0.3 for _ in text])
        some = substrings.suffix_order(data, substrings._words(data), wanted).tolist()
        assert sorted(some) == np.flatnonzero(wanted).tolist() and [key(i) for i in some] == sorted(map(key, some))


def expected(docs):
    """Removed places of each document, from a dictionary of all 50-byte strings."""
    first = {}
    for i, t in sorted(docs):
        for k in range(len(t) - 49):
            first.setdefault(t[k:k + 50], i)
    return {i: {k + j for k in range(len(t) - 49) if first[t[k:k + 50]] < i for j in range(50)} for i, t in docs}


@pytest.mark.parametrize("bucket_bytes", [16 << 20, 4000])
def test_removed_bytes_equal_brute_force(table, monkeypatch, bucket_bytes):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(3)
    pool = [" ".join(prose(k, 6 + 3 * k)) + " é" for k in range(12)] + ["ab" * 60, "z" * 130, "x" * 49, "y" * 50]
    docs = [(i, "".join(rng.choice(pool)[rng.randrange(4):] for _ in range(rng.randrange(6)))) for i in range(120)]
    rng.shuffle(docs)
    want = expected([(i, t.encode()) for i, t in docs])
    for r in substrings.remove_repeated_bytes(table(docs)).collect():
        data = dict(docs)[r.doc_id].encode()
        gone = {k for s in r.spans for k in range(s.start, s.end)}
        assert gone == want[r.doc_id] and r.n_bytes == len(data)
        assert r.kept == bytes(b for k, b in enumerate(data) if k not in gone)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_odd_rows(table):
    docs = table(list(enumerate(ODD_TEXTS)) + [(6, "x" * 5000), (20, "x" * 60), (None, "x" * 60)])
    out = [(r.doc_id, sum(s.end - s.start for s in r.spans)) for r in substrings.remove_repeated_bytes(docs).collect()]
    assert len(out) == 12 and [x for x in out if x[1]] == [(20, 60)]
    assert substrings.remove_repeated_bytes(table([])).count() == 0


def test_cutting_takes_little_memory_beside_the_text():
    texts = pa.table({"doc_id": list(range(400)), "text": [" ".join(prose(i, 3000)) for i in range(400)]})
    tracemalloc.start()
    try:
        n_pieces = sum(len(key) for *_, key, _, _ in substrings.pieces_of(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert texts.nbytes > 6 << 20 and n_pieces > texts.nbytes // 30
    assert peak < 5 * texts.nbytes
