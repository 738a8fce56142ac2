from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slotscope.llm import near_duplicates as nd
from slotscope.llm.components import connected_components
from tests.llm.conftest import ODD_TEXTS, prose


def plain_distance(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def test_banded_distance_equals_full_table():
    rng = random.Random(3)
    for _ in range(3000):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(14))] for _ in range(2))
        if rng.random() < 0.5:
            b = a[:rng.randrange(14)] + [9] + a
        limit = rng.randrange(14)
        got, want = nd.edit_distance_within(np.array(a, int), np.array(b, int), limit), plain_distance(a, b)
        assert got == want if want <= limit else got > limit


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (9, 8), (20, 21), (21, 20), (7, 7)] + [(100, k) for k in range(101, 140)],
                                  "a long, b long")
    got = {r.id: r.root for r in connected_components(edges).collect()}
    assert got == {3: 3, 4: 3, 5: 3, 8: 3, 9: 3, 20: 20, 21: 20, **{k: 100 for k in range(100, 140)}}


@pytest.fixture(scope="module")
def edited():
    """40 texts, each with two copies in which one word in 25 is another, and an exact copy."""
    rng, docs = random.Random(8), []
    for k in range(40):
        words = prose(k, 60 + 7 * k)
        for copy in range(3):
            own = [w if not copy or rng.random() > 0.04 else "new" + w for w in words]
            docs.append((10 * k + copy, " ".join(own)))
        docs.append((10 * k + 3, " ".join(words).upper() + "!"))
    return docs


def test_groups_are_the_edited_copies(table, edited):
    got = {r.doc_id: r.group_id for r in nd.near_duplicate_groups(table(edited)).collect()}
    assert got == {i: i // 10 * 10 for i, _ in edited}


def test_shared_passage_links_nothing(table):
    passage = prose(99, 60)
    docs = [(i, " ".join(prose(i, 90) + passage + prose(i + 500, 60))) for i in range(50)]
    docs += [(i + 100, t + " end") for i, t in docs]
    got = {r.doc_id: r.group_id for r in nd.near_duplicate_groups(table(docs)).collect()}
    assert got == {i: i % 100 for i, _ in docs}


def scattered(words, share, rng):
    """The words with this share of them changed, at random places."""
    changed = set(rng.sample(range(len(words)), round(share * len(words))))
    return [f"new{rng.random()}".replace(".", "") if k in changed else w for k, w in enumerate(words)]


def linked(got, docs):
    """Of the pairs (2k, 2k + 1) that a full alignment finds alike, the share that is in one group."""
    alike = [i for i in range(0, len(docs), 2)
             if plain_distance(docs[i][1].split(), docs[i + 1][1].split()) <= 0.2 * len(docs[i][1].split()) + 1e-9]
    assert len(alike) > len(docs) // 3
    return sum(got[i] == got[i + 1] for i in alike) / len(alike)


def test_pairs_at_the_threshold_are_found(table):
    rng, docs = random.Random(4), []
    for k in range(150):
        words = prose(k, 200)
        docs += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(scattered(words, 0.2, rng)))]
    got = {r.doc_id: r.group_id for r in nd.near_duplicate_groups(table(docs)).collect()}
    assert linked(got, docs) >= 0.97


def test_pairs_behind_a_common_template_are_found(table):
    rng, docs, template = random.Random(5), [], prose(7777, 140)
    for k in range(150):
        words = scattered(template, 0.05, rng) + prose(k, 60)
        docs += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(scattered(words, 0.17, rng)))]
    got = {r.doc_id: r.group_id for r in nd.near_duplicate_groups(table(docs)).collect()}
    assert linked(got, docs) >= 0.98
    assert len(set(got.values())) >= 150


def test_few_links_within_a_large_group_are_found(table):
    """Copies that are each alike to a few others only, while all share most of their runs."""
    rng, base = random.Random(6), prose(4242, 200)
    docs = [(i, " ".join(scattered(base, 0.115, rng))) for i in range(90)]
    texts = pa.array([t for _, t in docs])
    found, hashes = nd._normal_words(texts)
    words = [hashes[found.first[i]:found.first[i + 1]] for i in range(90)]
    pairs = [set(p) for p in nd.sketch(texts)[2].tolist()]
    root = list(range(90))
    for i in range(90):
        for j in range(i):
            if pairs[i] & pairs[j] and nd.alike(words[i], words[j], nd.SIMILARITY):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < 60
    got = {r.doc_id: r.group_id for r in nd.near_duplicate_groups(table(docs)).collect()}
    assert got == dict(enumerate(root))


def test_links_grow_with_the_documents_not_with_their_pairs(table):
    rng, base = random.Random(9), prose(31, 120)
    docs = table([(i, " ".join(scattered(base, 0.03, rng))) for i in range(60)] + [(60, " ".join(prose(32, 120)))])
    pairs = docs.select(F.col("doc_id").alias("a"), F.lit(120).alias("words_a")).join(
        docs.select(F.col("doc_id").alias("b"), F.lit(120).alias("words_b")), F.expr("a < b"))
    links = nd._links(pairs, docs, nd.SIMILARITY)
    assert 59 <= links.count() <= 3 * 59
    assert {(r.id, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(60)}


def test_word_counts_rule_out_no_alike_pair(table):
    rng, texts = random.Random(7), []
    for k in range(60):
        words = prose(k, rng.choice([5, 40, 300])) if k % 4 else ["same"] * 40 * k + prose(k, 9)
        texts += [" ".join(words), " ".join(scattered(words, 0.2 * rng.random(), rng))]
    rows = sorted(nd._word_counts(table(list(enumerate(texts)))).collect())
    counts = np.array([np.frombuffer(r.counts, np.uint8) for r in rows])
    words = [np.array([hash(w) for w in t.split()]) for t in texts]
    every = np.arange(len(texts))
    left = set(zip(*(x.tolist() for x in nd.may_be_alike(counts, np.array([len(w) for w in words]), every, every, nd.SIMILARITY))))
    alike = {(i, j) for i in every.tolist() for j in every.tolist() if nd.alike(words[i], words[j], nd.SIMILARITY)}
    assert alike <= left and len(left) < len(texts) ** 2 // 10


def meeting_pairs(spark, sizes):
    """How often each two documents of a group of texts with these numbers of words meet, and the rows sent for it."""
    members = spark.createDataFrame([(1, i, i, n, 6 * n) for i, n in enumerate(sizes)], "key long, id long, root long, n_words long, bytes int")
    cells = {}
    rows = nd._meetings(members, nd.SIMILARITY).collect()
    for r in rows:
        cells.setdefault((r.cell_a, r.cell_b), {}).setdefault(r.cell, []).append(r.id)
    met = {}
    for (a, b), docs in cells.items():
        for i in docs.get(a, []):
            for j in docs.get(b, []):
                if a != b or i < j:
                    met[min(i, j), max(i, j)] = met.get((min(i, j), max(i, j)), 0) + 1
    return met, len(rows)


def test_texts_of_a_large_group_are_sent_once(spark):
    met, rows = meeting_pairs(spark, [20 + 3 * i for i in range(300)])
    assert rows == 300
    assert len(met) == 300 * 299 // 2 and set(met.values()) == {1}


def test_alike_lengths_meet_once_in_groups_of_many_cells(spark, monkeypatch):
    monkeypatch.setattr(nd, "CELL_ROWS", 20)
    sizes = [20 + i for i in range(300)]
    met, _ = meeting_pairs(spark, sizes)
    assert set(met.values()) == {1}
    assert {(i, j) for i in range(300) for j in range(i + 1, 300) if sizes[i] >= nd.SIMILARITY * sizes[j]} <= set(met)


def test_odd_rows(table):
    docs = table(list(enumerate(ODD_TEXTS)) + [(3, "a"), (20, "A!"), (None, "b")])
    got = [(r.doc_id, r.group_id) for r in nd.near_duplicate_groups(docs).collect()]
    assert len(got) == 12 and (20, 3) in got and (1, 1) in got
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == 11
    assert nd.keep_one_of_each(table([])).count() == 0
