"""Mixing of sources to target weights along a training schedule.

Every source has a weight and a ramp: how its share of the batches changes from
the start of training to its end. The integral of the ramp says how much of the
source's target is due at any time. Its inverse gives each document of the
source a training position between 0 and 1, and the mix is sorted by position.

Only DataFrame functions are used. Running sums within a source go by slots of
the documents' hash, so a source may hold most of the corpus.

A null text has size 0. Documents without a source are a source of their own.
Rows of one id stand together. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

# Weights and (start, end) ramps, given to the sources in turn by name.
WEIGHTS = (5, 2, 1)
RAMPS = ((1.0, 3.0), (1.0, 1.0), (3.0, 1.0))
# Size of the mix as a share of the corpus, and how often a source may be seen.
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
_SLOT_BITS = 12


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than blanks, tabs and line ends."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[tuple[float, float]] = RAMPS,
                   total_share: float = TOTAL_SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target and ramp.

    Targets share ``total_share`` of all sizes by weight. None exceeds
    ``max_epochs`` times its source's size; what is above goes to the others by
    weight. With sources sorted by the level at which they are full, the level
    that uses up the total follows from running sums.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(names) - 1) % len(weights) + 1
    pick = lambda values: F.element_at(F.array(*(F.lit(float(v)) for v in values)), turn)
    full = F.col("source_size") * F.lit(float(max_epochs))
    by_level = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * F.lit(total_share) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", pick(weights)).withColumn("ramp_start", pick([a for a, _ in ramps]))
            .withColumn("ramp_end", pick([b for _, b in ramps])).withColumn("full", full)
            .withColumn("level", level)
            # The first source that its level doesn't fill sets the level of all after it.
            .withColumn("level", F.first(F.when(F.col("level") * F.col("weight") < F.col("full"), F.col("level")), True)
                        .over(by_level.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("target", F.least("full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))))
            .select("source", "source_size", "target", "ramp_start", "ramp_end"))


def _time_of(share: Column) -> Column:
    """When a linear ramp from ramp_start to ramp_end has asked for this share of its total."""
    a, b = F.col("ramp_start"), F.col("ramp_end")
    # a t + (b - a) t^2 / 2 = share (a + b) / 2, solved without dividing by b - a
    asked = share * (a + b)
    return asked / (a + F.sqrt(a * a + (b - a) * asked))


def assign_positions(docs: DataFrame, size: Column, **targets) -> DataFrame:
    """(row, size, source_size, target, taken, positions) for each row of ``docs`` (doc_id, source).

    ``positions`` are the times at which the document comes up, none to
    ``max_epochs`` of them, and ``taken`` is its size times their number.
    """
    max_epochs = targets.get("max_epochs", MAX_EPOCHS)
    order = F.xxhash64("doc_id")
    sized = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), size.alias("size"),
                        order.alias("order"), F.shiftrightunsigned(order, 64 - _SLOT_BITS).alias("slot"))
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")).checkpoint()
    source = Window.partitionBy("source")
    earlier = source.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.select("source", "slot", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("slot_start"))
    totals = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    plan = (starts.alias("s").join(source_targets(totals, **targets).alias("t"),
                                   F.col("s.source").eqNullSafe(F.col("t.source")))
            .select(F.col("s.source").alias("of"), F.col("slot").alias("at"), "slot_start", "source_size", "target",
                    "ramp_start", "ramp_end"))
    within = Window.partitionBy("source", "slot").orderBy("order", "row.doc_id", "size")
    middle = F.col("slot_start") + F.col("before") - F.col("size") / 2
    due = lambda epoch: middle + F.lit(epoch) * F.col("source_size")
    positions = F.filter(F.array(*(F.when(due(e) <= F.col("target"), _time_of(due(e) / F.col("target")))
                                   for e in range(max_epochs))), lambda t: t.isNotNull())
    return (sized.withColumn("before", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at")))
            .withColumn("positions", F.when(F.col("target") > 0, positions).otherwise(F.array().cast("array<double>")))
            .select("row", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions"))


def sort_by_position(rows: DataFrame, position: Column) -> DataFrame:
    """The rows (row, ...) in training order; those without a position come first, dealt by the hash of their id."""
    order = ("position", "tie")
    return (rows.withColumn("position", position).withColumn("tie", F.xxhash64("row.doc_id"))
            .repartitionByRange(*order).sortWithinPartitions(*order))


def mix_documents(docs: DataFrame, **targets) -> DataFrame:
    """The documents of the mix in training order; one that comes up twice stands there twice."""
    placed = assign_positions(docs, word_count("text"), **targets).select("row", F.explode("positions").alias("position"))
    return sort_by_position(placed, F.col("position")).select("row.*")
