"""Line and sentence dedup against a search of every run of units."""

from __future__ import annotations

import random
import re

from slotscope.llm import lines, sentences
from tests.llm.conftest import ODD_TEXTS, prose


def split_lines(text):
    return re.findall(r"[^\n]+\n?|\n", text)


def split_sentences(text):
    return re.findall(r".+?(?:\n+|[.!?]\s+(?=\S)|\s+(?=[A-Z])|$)", text, re.S) if text else []


def expected(docs, split, min_units, min_words):
    """Texts without the units covered by a long enough run that stands earlier."""
    units = {i: [(u, u.strip(" \n\t"), len(u.split())) for u in split(t)] for i, t in docs}
    first, out = {}, {}
    def runs(i):
        full = [k for k, u in enumerate(units[i]) if u[2]]
        for a in range(len(full)):
            for b in range(a + min_units, len(full) + 1):
                if sum(units[i][k][2] for k in full[a:b]) >= min_words:
                    yield tuple(units[i][k][1] for k in full[a:b]), full[a], full[b - 1]
    for i in sorted(units):
        for run, a, _ in runs(i):
            first.setdefault(run, (i, a))
    for i in units:
        gone = {k for run, a, b in runs(i) if first[run] != (i, a) for k in range(a, b + 1)}
        out[i] = "".join(u[0] for k, u in enumerate(units[i]) if k not in gone)
    return out


def corpus(end):
    rng = random.Random(5)
    pool = [" ".join(prose(k, 1 + k % 7)).capitalize() + end for k in range(25)]
    return [(i, "".join(rng.choice(pool) for _ in range(rng.randrange(9)))) for i in range(60)]


def test_lines_equal_brute_force(table):
    docs = corpus("\n")
    got = {r.doc_id: r.text for r in lines.delete_repeated_lines(table(docs)).select("row.*").collect()}
    assert got == expected(docs, split_lines, 1, lines.MIN_WORDS)


def test_sentences_equal_brute_force(table):
    docs = corpus(". ")
    got = {r.doc_id: r.text for r in sentences.remove_repeated_spans(table(docs)).select("row.*").collect()}
    assert got == expected(docs, split_sentences, sentences.MIN_SENTENCES, sentences.MIN_WORDS)


def test_passage_in_foreign_text_goes(table):
    passage = " ".join(prose(1, 30)).capitalize() + ". " + " ".join(prose(2, 25)).capitalize() + "."
    docs = [(i, f"{' '.join(prose(10 + i, 40))} {passage} {' '.join(prose(50 + i, 40)).capitalize()}") for i in (3, 1, 2)]
    got = {r.doc_id: r.text for r in sentences.remove_repeated_spans(table(docs)).select("row.*").collect()}
    assert passage in got[1]
    assert all(passage[:50] not in got[i] and len(got[i].split()) == 80 for i in (2, 3))


def test_odd_rows(table):
    rows = list(enumerate(ODD_TEXTS)) + [(3, "a"), (3, "a"), (None, "x y z w v"), (None, None)]
    docs = table(rows, lang=None, source=None)
    for cut in (lines.delete_repeated_lines(docs), sentences.remove_repeated_spans(docs)):
        out = cut.select("row.*").collect()
        assert len(out) == len(rows) and out[0].asDict().keys() == set(docs.columns)
        assert sum(r.text is None for r in out) == 2
    kept = lines.drop_repeated_lines(table([(1, "a b c d e\n"), (2, "a b c d e\n"), (3, ""), (4, None)]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert not lines.drop_repeated_lines(table([])).collect()
