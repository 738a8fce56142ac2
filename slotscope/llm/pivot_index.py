"""Vectors of nearly the same direction, found by a pivot-permutation index.

Each vector is described by its ``NEAREST`` nearest reference points (pivots), nearest first. Pivots are
spread over a sample of the vectors. Vectors close to each other share most of them, so a
vector is entered in one inverted list for each three of its pivots that include one of its first
``LEADING``. Two vectors that meet in a list share three pivots at least and are compared.

Vectors with the same set of pivots form cells, and the lists hold cells. A cell's members within half the
angle that links two vectors of its centre are all linked with each other, and are only
counted: copies and near copies never become pairs, however many there are. Centres and radii decide
most pairs of cells in the same way. Members are compared one by one, in
blocks, only where they don't.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from slotscope.llm.components import connected_components

SIMILARITY = 0.95
NEAREST = 8
SHARED = 3
LEADING = 4
PIVOT_SPACING = 0.9  # cosine that two pivots stay below
PIVOTS = 28  # times the cube root of the number of vectors, so that inverted lists keep their length
MOST_PIVOTS = 1 << 14  # sent to every task; beyond it lists grow with the data
BLOCK = 1024
SLACK = 1e-6  # more than rounding can change an angle by


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length 1; short ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy().astype(float)
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares of extreme components stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, n: int, width: int) -> np.ndarray:
    """Reference points that lie apart: from a sample of twice their number, then random directions if it has too few."""
    count = min(int(PIVOTS * n ** (1 / 3)) + NEAREST, MOST_PIVOTS)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(2 * count).select("embedding").toArrow()["embedding"].combine_chunks()
    random = np.random.default_rng(1).normal(size=(count, width))
    random /= np.linalg.norm(random, axis=1, keepdims=True)
    pivots, found = np.zeros((count, width)), 0
    for v in np.vstack((_unit(sample, width), random)):
        if found < count and (pivots[:found] @ v).max(initial=-1) < PIVOT_SPACING:
            pivots[found], found = v, found + 1
    return np.vstack((pivots[:found], random[:max(0, NEAREST - found)]))


def describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(vec_id, embedding, near): the nearest pivots of each vector, nearest first."""
    def work(batches):
        step = max(1, (1 << 22) // len(pivots))
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                near = -_unit(batch.column("embedding"), pivots.shape[1]) @ pivots.T
                some = np.argpartition(near, NEAREST - 1, axis=1)[:, :NEAREST]
                some = np.take_along_axis(some, np.lexsort((some, np.take_along_axis(near, some, 1))), 1)
                ends = np.arange(len(batch) + 1, dtype=np.int32) * NEAREST
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(some.ravel().astype(np.int32)))], names=["vec_id", "embedding", "near"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(work, f"vec_id long, embedding {kind}, near array<int>")


def _cosine(a: str, b: str) -> Column:
    def dot(x, y):
        products = F.zip_with(x, y, lambda p, q: F.coalesce(p.cast("double") * q.cast("double"), F.lit(0.0)))
        return F.aggregate(products, F.lit(0.0), lambda s, p: s + p)
    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def _angle(cosine: Column | str) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def _blocks(balls: DataFrame, members: DataFrame) -> DataFrame:
    """(ball, block, points): the members of the balls (ball, n) in blocks of about ``BLOCK``."""
    block = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / BLOCK))
    return (members.join(balls, "ball").withColumn("block", block).groupBy("ball", "block")
            .agg(F.collect_list(F.struct("vec_id", "node", "embedding")).alias("points")))


def _compare(pairs: DataFrame, similarity: float, width: int) -> DataFrame:
    """(vec_id, links, node, root) for all members of the block pairs (a, b, same) that are linked within their pair.

    Nodes with one root are linked with each other through members of the pair.
    """
    def work(batches):
        for batch in batches:
            for i in range(len(batch)):
                a, b = (batch.column(c).slice(i, 1).flatten() for c in ("a", "b"))
                linked = _unit(a.field("embedding"), width) @ _unit(b.field("embedding"), width).T >= similarity
                ids = [np.asarray(x.field("vec_id")) for x in (a, b)]
                nodes = [np.asarray(x.field("node")) for x in (a, b)]
                if batch.column("same")[i].as_py():
                    np.fill_diagonal(linked, False)
                roots, most = [n.copy() for n in nodes], np.iinfo(np.int64).max
                while True:  # the least node spreads along the links
                    left = np.minimum(roots[0], np.where(linked, roots[1], most).min(axis=1, initial=most))
                    right = np.minimum(roots[1], np.where(linked.T, left, most).min(axis=1, initial=most))
                    if (left == roots[0]).all() and (right == roots[1]).all():
                        break
                    roots = [left, right]
                sides = [(ids[0], linked.sum(axis=1), nodes[0], roots[0])]
                if not batch.column("same")[i].as_py():
                    sides.append((ids[1], linked.sum(axis=0), nodes[1], roots[1]))
                out = [np.concatenate(x) for x in zip(*sides)]
                hit = out[1] > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[hit].astype(np.int64)) for x in out], names=["vec_id", "links", "node", "root"])

    return pairs.mapInArrow(work, "vec_id long, links long, node long, root long")


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each vec_id of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine reaches ``similarity``. ``n_links`` counts a vector's direct links,
    ``component_id`` is the least id that links lead to, and ``kept`` marks it. Vectors that are null, zero or
    hold null or non-finite components are linked with nothing. Of rows with one id the least vector
    counts. Rows without an id can't be told apart and are left out. Shorter vectors end in zeros.
    Ties in distance to pivots go to the pivot chosen first.
    """
    named = vectors.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).checkpoint()
    sane = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))
    rows = named.where(sane)
    n, width = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n:
        return named.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    limit = float(np.arccos(similarity))

    described = describe(rows, choose_pivots(rows, n, width)).withColumn("pivots", F.array_sort("near"))
    cells = described.groupBy("pivots").agg(F.min(F.struct("vec_id", "embedding", "near")).alias("centre"))
    apart = F.when(F.col("vec_id") == F.col("centre.vec_id"), 0.0).otherwise(_angle(_cosine("embedding", "centre.embedding")))
    placed = described.join(cells, "pivots").withColumn("apart", apart).withColumn("loose", F.col("apart") > limit / 2 - SLACK)
    members = placed.select("vec_id", "embedding", F.struct(F.col("centre.vec_id").alias("cell"), "loose").alias("ball"),
                            F.when(F.col("loose"), F.col("vec_id")).otherwise(F.col("centre.vec_id")).alias("node"),
                            "apart").checkpoint()
    centres = cells.select(F.col("centre.vec_id").alias("cell"), "centre.embedding", "centre.near")
    balls = (members.groupBy("ball").agg(F.count("*").alias("n"), F.max("apart").alias("radius"))
             .join(centres, F.col("ball.cell") == F.col("cell")).select("ball", "n", "radius", "embedding", "near").checkpoint())

    near = [F.get("near", F.lit(i)) for i in range(NEAREST)]
    lists = [F.array_sort(F.array(*(near[i] for i in chosen))) for chosen in combinations(range(NEAREST), SHARED) if chosen[0] < LEADING]
    number = F.aggregate("pivot_list", F.lit(0).cast("long"), lambda s, p: s * MOST_PIVOTS + p)
    entries = balls.select("ball", F.explode(F.array(*lists)).alias("pivot_list")).select("ball", number.alias("list"))
    met = (entries.withColumnRenamed("ball", "a").join(entries.withColumnRenamed("ball", "b"), "list")
           .where("a < b").select("a", "b").distinct())
    sides = [balls.select(F.col("ball").alias(s), F.struct("n", "radius", "embedding").alias(f"of_{s}")) for s in "ab"]
    reach = F.col("of_a.radius") + F.col("of_b.radius")
    between = (F.when(reach == 0, F.when(F.col("cosine") >= similarity, "all").otherwise("none"))
               .when(_angle("cosine") - reach > limit + SLACK, "none")
               .when(~F.col("a.loose") & ~F.col("b.loose") & (_angle("cosine") + reach < limit - SLACK), "all").otherwise("some"))
    pairs = (met.join(sides[0], "a").join(sides[1], "b").withColumn("cosine", _cosine("of_a.embedding", "of_b.embedding"))
             .select("a", "b", F.col("of_a.n").alias("n_a"), F.col("of_b.n").alias("n_b"), between.alias("linked"))
             .where("linked != 'none'").checkpoint())

    alike = pairs.where("linked = 'all'")
    counted = (alike.select(F.col("a").alias("ball"), F.col("n_b").alias("links"))
               .unionByName(alike.select(F.col("b").alias("ball"), F.col("n_a").alias("links")))
               .unionByName(balls.where("not ball.loose").select("ball", (F.col("n") - 1).alias("links")))
               .groupBy("ball").agg(F.sum("links").alias("ball_links")))

    open_ = pairs.where("linked = 'some'").select("a", "b").unionByName(
        balls.where("ball.loose and n > 1").select(F.col("ball").alias("a"), F.col("ball").alias("b")))
    needed = balls.join(open_.select(F.explode(F.array("a", "b")).alias("ball")).distinct(), "ball", "left_semi").select("ball", "n")
    blocks = _blocks(needed, members)
    left, right = (blocks.select(F.col("ball").alias(s), F.col("block").alias(f"block_{s}"), F.col("points").alias(f"points_{s}")) for s in "ab")
    block_pairs = (open_.join(left, "a").join(right, "b").where("a != b or block_a <= block_b")
                   .select(F.col("points_a").alias("a"), F.col("points_b").alias("b"), F.expr("a = b and block_a = block_b").alias("same")))
    compared = _compare(block_pairs, similarity, width).checkpoint()

    edges = (alike.select(F.col("a.cell").alias("a"), F.col("b.cell").alias("b"))
             .unionByName(compared.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    roots = connected_components(edges).withColumnRenamed("id", "node")
    single = compared.groupBy("vec_id").agg(F.sum("links").alias("own_links"))
    linked = (members.select("vec_id", "ball", "node").join(counted, "ball", "left").join(single, "vec_id", "left").join(roots, "node", "left")
              .select("vec_id", (F.coalesce("ball_links", F.lit(0)) + F.coalesce("own_links", F.lit(0))).alias("n_links"),
                      F.coalesce("root", "node").alias("component_id")))
    return (named.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
