"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three characters,
words padded with blanks) by rank. A text takes the language whose profile is
nearest by out-of-place distance: the sum, over the text's own most frequent
n-grams, of how far each stands from its place in the profile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

PROFILE_SIZE = 400
UNDETERMINED = "und"


def letters(texts: list[str | None]) -> list[np.ndarray]:
    """Per text, the code points of its lower-cased letters, with one blank before, between and after words."""
    joined = "\0".join([(t or "").replace("\0", " ") for t in texts]).lower()
    points = np.frombuffer(f"\0{joined}\0".encode("utf-32-le", "replace"), np.uint32)
    seen = np.flatnonzero(np.bincount(points))
    is_letter = np.zeros(int(seen[-1]) + 1, bool)
    is_letter[[p for p in seen if chr(p).isalpha()]] = True
    inside = is_letter[points]
    # A blank stays where a word ends; each text begins with its separator's blank.
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    ends = np.flatnonzero(points == 0)
    keep[ends] = True
    rest = np.where(inside, points, 32)[keep].astype(np.int64)
    at = np.cumsum(keep)[ends] - 1
    return [rest[i:j + 1] if rest[j - 1] != 32 or j - i < 2 else rest[i:j] for i, j in zip(at[:-1], at[1:])]


def text_ngrams(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams of a text's letters; none if it has no letter."""
    if len(points) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    two = points[:-1] << 21 | points[1:]
    codes = np.concatenate((points, two, two[:-1] << 21 | points[2:]))
    codes.sort()
    first = np.flatnonzero(codes[1:] != codes[:-1]) + 1
    # The blank alone is the smallest code and doesn't count.
    return codes[first], np.diff(np.append(first, len(codes)))


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, ties to the smaller code."""
    rare = np.maximum(0, 65535 - counts).astype(np.uint16) if counts.max(initial=0) < 65536 else -counts
    return codes[np.argsort(rare, kind="stable")[:size]]


def _by_text(texts: pa.Array, rows: int = 256):
    """The letters of each text, a few hundred texts at a time."""
    for k in range(0, len(texts), rows):
        yield from letters(texts.slice(k, rows).to_pylist())


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """(lang, ngram, rank) from the texts (text, lang) with a language."""
    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                found = [text_ngrams(p) for p in _by_text(batch.column("text").filter(pa.array(langs == lang)))]
                codes, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                n = np.bincount(where, np.concatenate([n for _, n in found]), minlength=len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(n)],
                                                 names=["lang", "ngram", "n"])

    counts = (labelled.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    return counts.withColumn("rank", place).where(F.col("rank") <= size).select("lang", "ngram", "rank")


def identify(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Each row of ``docs`` (with ``text``) and its ``lang_pred`` and ``score``, which replace columns of these names.

    The score is one less the distance as a share of the greatest possible one. Null
    texts and those without a letter are undetermined and score zero. Profiles hold
    ``size`` n-grams for each language, so they go to all tasks.
    """
    docs = docs.drop("lang_pred", "score")
    learned: dict[str, list[tuple[int, int]]] = {}
    for r in profiles.orderBy("lang", "rank").toLocalIterator():
        learned.setdefault(r.lang, []).append((r.ngram, r.rank - 1))
    model = [(lang, *(np.array(x, np.int64) for x in zip(*sorted(pairs)))) for lang, pairs in sorted(learned.items())]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def best(points: np.ndarray) -> tuple[str, float]:
        own = ranked(*text_ngrams(points), size)
        if not len(own) or not shared.value:
            return UNDETERMINED, 0.0
        place, distances = np.arange(len(own)), []
        for _, codes, ranks in shared.value:
            at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            distances.append(int(np.where(codes[at] == own, np.abs(ranks[at] - place), size).sum()))
        k = int(np.argmin(distances))
        return shared.value[k][0], 1 - distances[k] / (size * len(own))

    def predict(batches):
        for batch in batches:
            found = [best(p) for p in _by_text(batch.column("text"))]
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array([x for x, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())], names=[*rest, "lang_pred", "score"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(predict, f"{columns}, lang_pred string, score double")
