from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotscope.llm import language, metric_tree
from tests.llm.conftest import ODD_TEXTS


def test_ngrams_equal_plain_count():
    texts = ["Ab, c1d ab", "é\0Ü", "x"]
    for text, points in zip(texts, language.letters(texts)):
        padded = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
        plain = {}
        for n in (1, 2, 3):
            for k in range(len(padded) - n + 1):
                g = padded[k:k + n]
                if g != " ":
                    code = sum(ord(c) << 21 * (n - 1 - j) for j, c in enumerate(g))
                    plain[code] = plain.get(code, 0) + 1
        assert dict(zip(*(x.tolist() for x in language.text_ngrams(points)))) == plain


def test_languages_are_told_apart(spark):
    # Made-up sentences in the words of two languages.
    words = {"en": "the of and with this that house water from which under".split(),
             "de": "der die und mit dieses das haus wasser aus welche unter".split()}
    rng = np.random.default_rng(1)
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words[l], 30)), l) for i in range(60) for l in ("en", "de")],
                                 "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id % 3 != 1"))
    out = language.identify(docs, profiles).collect()
    assert all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in out)


def test_language_odd_rows(table):
    docs = table(list(enumerate(ODD_TEXTS)) + [(3, "a")])
    profiles = language.learn_profiles(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, profiles).collect()}
    assert got[0] == got[1] == got[2] == got[4] == ("und", 0.0) and got[3][0] == "en"
    clash = language.identify(docs.selectExpr("*", "1 score", "2 lang_pred"), profiles)
    assert clash.columns[-2:] == ["lang_pred", "score"] and clash.where("doc_id = 3").first().lang_pred == "en"
    nothing = language.identify(docs, language.learn_profiles(table([])))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    assert language.identify(table([]), profiles).count() == 0


@pytest.mark.parametrize("tree_size", [20_000, 150])
def test_search_equals_brute_force(spark, monkeypatch, tree_size):
    monkeypatch.setattr(metric_tree, "TREE_SIZE", tree_size)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 12))
    vectors = [(centres[i % 8] + 0.2 * rng.normal(size=12)).round(2).tolist() for i in range(700)]
    vectors[10:40] = [vectors[10]] * 30
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, score string")
    got = {}
    for r in metric_tree.top_k(df, F.col("vec_id") % 20 == 0, 9, 64).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    whole = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int)
    for q in range(0, 700, 20):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:9]
        assert got[q] == [(-s, i) for s, i in scores]
    assert set(got) == set(range(0, 700, 20))


def test_search_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (3, [2.0]), (3, [1.0]), (None, [5.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id, r.score) for r in metric_tree.top_k(df, F.col("vec_id") == 0, 5).collect()] == [(0, 3, 1)]
    assert metric_tree.top_k(df.limit(0), F.col("vec_id") == 0, 5).count() == 0
