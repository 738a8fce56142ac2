"""Exact search for the vectors of greatest inner product, with M-trees.

The vectors are dealt to trees of bounded size. A tree is made of pages: an inner
page has for each entry a pivot, the radius that covers everything below it and its
distance to the page's own pivot; a leaf page has vectors and their distances to
its pivot. A query opens pages best first. For a pivot p with radius r, no vector x
below it has q.x above q.p + |q| r, and the stored distance to the parent pivot gives a
weaker bound without computing q.p at all.

Queries go to the trees in blocks, and the best of each tree are merged.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

LEAF_SIZE = 1024
FANOUT = 8
TREE_SIZE = 20_000
QUERY_BLOCK = 256


def build(ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE, fanout: int = FANOUT) -> list[dict]:
    """Pages of an M-tree; the first is the root."""
    pages: list[dict] = []

    def page(members: np.ndarray, pivot: np.ndarray) -> tuple[int, float]:
        number, apart = len(pages), np.linalg.norm(vectors[members] - pivot, axis=1)
        pages.append({"pivot": pivot})
        radius = float(apart.max(initial=0))
        # Pivots spread out: each is the member farthest from those before it.
        pivots, nearest = [], apart.copy()
        if len(members) > leaf_size:
            owner, nearest = np.zeros(len(members), np.int64), np.full(len(members), np.inf)
            at = int(apart.argmax())
            for k in range(fanout):
                far = np.linalg.norm(vectors[members] - vectors[members[at]], axis=1)
                owner[far < nearest] = k
                nearest = np.minimum(nearest, far)
                pivots.append(vectors[members[at]])
                at = int(nearest.argmax())
                if nearest[at] == 0:
                    break
        if len(pivots) < 2:  # few members, or all alike
            order = np.argsort(apart, kind="stable")
            pages[number] |= {"ids": ids[members[order]], "vectors": vectors[members[order]], "apart": apart[order]}
            return number, radius
        below = [(*page(members[owner == k], p), float(np.linalg.norm(p - pivot))) for k, p in enumerate(pivots)]
        pages[number] |= {"below": [b for b, _, _ in below], "radius": np.array([r for _, r, _ in below]),
                          "apart": np.array([d for _, _, d in below]), "vectors": np.stack(pivots)}
        return number, radius

    page(np.arange(len(ids)), vectors.mean(axis=0) if len(ids) else np.zeros(0))
    return pages


def search(pages: list[dict], own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
    """(score, id) of the k best vectors other than ``own``, ties to the smaller id."""
    length = float(np.linalg.norm(query))
    slack = 1e-6 * (1 + length)
    scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = -np.inf
    todo = [(-np.inf, 0, float(pages[0]["pivot"] @ query))]
    while todo:
        bound, number, at_pivot = heapq.heappop(todo)
        if -bound < least:
            break
        page = pages[number]
        reach = page["apart"] + page.get("radius", 0.0)
        open_ = np.flatnonzero(at_pivot + length * reach + slack * (1 + reach) >= least)
        if not len(open_):
            continue
        dots = page["vectors"][open_] @ query
        if "below" in page:
            radius = page["radius"][open_]
            for i, dot, most in zip(open_, dots, dots + length * radius + slack * (1 + radius)):
                if most >= least:
                    heapq.heappush(todo, (-most, page["below"][i], float(dot)))
            continue
        ids, dots = page["ids"][open_], np.rint(dots).astype(np.int64)
        good = (ids != own) & (dots >= least)
        scores, found = np.concatenate((scores, dots[good])), np.concatenate((found, ids[good]))
        if len(found) > k:
            best = np.lexsort((found, -scores))[:k]
            scores, found = scores[best], found[best]
        if len(found) == k:
            least = scores.min()
    order = np.lexsort((found, -scores))
    return list(zip(scores[order].tolist(), found[order].tolist()))


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: float | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, the k other vectors of greatest inner product.

    ``vectors`` has vec_id and embedding. Components become floor(scale * x), and scores
    are exact integers. Vectors that are null or hold a null or non-finite component take no part, nor do
    rows without an id. Of rows with one id the least vector counts. Shorter vectors end in zeros.
    """
    sane = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale or 1)) * x.cast("double")).cast("double"))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(sane)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .select("vec_id", whole.alias("v")).checkpoint())
    n, n_queries, width = rows.agg(F.count("*"), F.count_if(is_query), F.max(F.size("v"))).first()
    n_trees, n_blocks = -(-n // TREE_SIZE) or 1, -(-n_queries // QUERY_BLOCK) or 1
    deal = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")

    def matrix(column) -> np.ndarray:
        out = np.zeros((len(column), width or 0))
        for i, v in enumerate(column):
            out[i, :len(v)] = v
        return out

    def tree(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        pages = build(group["vec_id"].to_numpy(), matrix(group["v"]))
        return pd.DataFrame({"tree": [group["tree"].iloc[0]], "pages": [pickle.dumps(pages)]})

    def block(group: pd.DataFrame) -> pd.DataFrame:
        content = pickle.dumps((group["vec_id"].to_numpy(), matrix(group["v"])))
        return pd.DataFrame({"queries": [content]})

    def look_up(batches):
        for batch in batches:
            for pages, queries in zip(batch.column("pages"), batch.column("queries")):
                pages, (ids, points) = pickle.loads(pages.as_py()), pickle.loads(queries.as_py())
                found = [(q, v, s) for q, p in zip(ids.tolist(), points) for s, v in search(pages, q, p, k)]
                yield pa.RecordBatch.from_pylist([dict(zip(("query_id", "vec_id", "score"), f)) for f in found],
                                                 pa.schema([(c, pa.int64()) for c in ("query_id", "vec_id", "score")]))

    trees = rows.withColumn("tree", deal(n_trees, 1)).groupBy("tree").applyInPandas(tree, "tree int, pages binary")
    blocks = (rows.where(is_query).withColumn("block", deal(n_blocks, 2)).groupBy("block")
              .applyInPandas(block, "queries binary")
              .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (blocks.join(trees, "tree").select("pages", "queries").repartition(n_trees * n_blocks)
            .mapInArrow(look_up, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
