"""A training order that mixes sources by weights which change over time.

Each source gets a number of words to contribute: its share by weight, at most
``MAX_PASSES`` times what it has. Its documents, in a fixed random order, form a
stream that starts over when it is used up, and the source's first words up to
its target are taken.

When they are taken follows from the source's weight schedule. Training time
runs from 0 to 1 and the source's weight at time t is ``1 + drift * (2t - 1)``
times its mean. The integral, ``t + drift * (t^2 - t)``, is the part of the
target that training has asked for by then; its inverse turns a document's
place in the source's stream into a training position. Sorting all sources by
position gives the order to train in.

Places in a stream are running sums. They are taken within small hash buckets
and then over bucket totals, so no source, however large, goes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm import native
from shelfline.llm.documents import one_per_id
from shelfline.llm.storage import saved

WEIGHTS = (5, 2, 1)
#: Sources of the first weight fade out over training, those of the last one grow.
DRIFTS = (-0.5, 0.0, 0.5)
MAX_PASSES = 3
BUCKET_BITS = 16


def _cycle(rank: Column, values: Sequence[float]) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                        (rank % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   drifts: Sequence[float] = DRIFTS) -> DataFrame:
    """One row per source: its size, its target in words, its weight's drift.

    Sources take the weights in turn, in code point order with null last. What a
    source cannot supply is shared out among the others by weight: with level L,
    each target is the smaller of L * weight and the source's limit, and L makes
    the targets add up to all words there are.
    """
    everything = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    ranked = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", _cycle(F.col("rank"), weights))
        .withColumn("drift", _cycle(F.col("rank"), drifts))
        .withColumn("limit", F.col("source_size") * float(MAX_PASSES)))
    # If all sources that reach their limit at a lower level are full, the rest share this level.
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levelled = ranked.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (levelled.withColumn("level", F.max(fits).over(whole))
            .select("source", "rank", "source_size", "drift",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _position(part: Column, drift: Column) -> Column:
    """The time by which the schedule has asked for this part of the target."""
    linear = 1 - drift
    return F.when(drift == 0, part).otherwise(
        (F.sqrt(linear * linear + 4 * drift * part) - linear) / (2 * drift))


def training_order(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                   drifts: Sequence[float] = DRIFTS) -> DataFrame:
    """Assign every document its words to take and its training positions.

    Returns ``doc_id, source, size, source_size, target, taken, positions``,
    sorted by first position; ``positions`` has one entry per pass that takes
    words of the document, and documents that are not taken come last with an
    empty one. ``docs`` needs ``doc_id``, ``text`` and ``source``; rows without
    an id, or with one that came already, are left out. Null
    and empty texts have size 0 and are never taken; null is a source like any
    other. The order depends on the ids and sizes alone, so reruns agree.
    """
    sizes = saved(one_per_id(docs).select(
        "doc_id", "source", native.word_count(native.text_or_empty()).alias("size")), "sizes")
    targets = source_targets(sizes, weights, drifts)
    order = F.xxhash64("doc_id")
    placed = (sizes.withColumnRenamed("source", "own_source")
              .join(targets, F.col("own_source").eqNullSafe(F.col("source"))).drop("own_source")
              .withColumn("order", order)
              .withColumn("bucket", F.shiftrightunsigned("order", 64 - BUCKET_BITS)))
    totals = (placed.groupBy("rank", "bucket").agg(F.sum("size").alias("bucket_size"))
              .select("rank", "bucket", (F.sum("bucket_size").over(
                  Window.partitionBy("rank").orderBy("bucket")) - F.col("bucket_size"))
                  .alias("bucket_start")))
    inside = F.sum("size").over(Window.partitionBy("rank", "bucket").orderBy("order", "doc_id"))
    placed = (placed.withColumn("inside", inside - F.col("size")).join(totals, ["rank", "bucket"])
              .withColumn("start", F.col("inside") + F.col("bucket_start"))
              .withColumn("wanted", F.round("target").cast("long")))

    def taken(number: int) -> Column:
        begin = F.col("start") + number * F.col("source_size")
        return F.greatest(F.lit(0), F.least(F.col("size"), F.col("wanted") - begin))

    def position(number: int) -> Column:
        begin = F.col("start") + number * F.col("source_size")
        return F.when(taken(number) > 0, _position(begin / F.col("wanted"), F.col("drift")))

    passes = range(MAX_PASSES)
    return (placed.select(
        "doc_id", "source", "size", "source_size", "target",
        sum((taken(p) for p in passes), F.lit(0)).cast("long").alias("taken"),
        F.array_compact(F.array(*[position(p) for p in passes])).alias("positions"))
        .orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id"))
