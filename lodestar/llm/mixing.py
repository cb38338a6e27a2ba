"""Mixing sources to target weights by weighted fair queueing.

The documents of a source queue in a shuffled, repeatable order. Each gets a
virtual finish time: the words of its source up to and including it, divided
by the source's target. A range sort by that time interleaves the sources in
proportion to their targets, and the total budget is used up at time 1, where
the queue is cut. A source smaller than its target queues again and again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.common import SPACED_WORD, Steps

#: Ranges of the shuffled order whose sums are added up first, so that the
#: running total of a source is not one task's work.
RANGES = 4096


def n_words(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(SPACED_WORD)).cast("bigint")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the distinct values of ``source``, in turns by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    )


def targets(sizes: DataFrame, most_times: int = 3) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    The targets share the total of all sizes by weight. None is above
    ``most_times`` its source's size; what is cut off goes to the others by
    weight, again and again until none is above."""
    level = None
    full = most_times * F.col("source_size")
    while True:
        capped = F.lit(False) if level is None else full <= F.col("weight") * F.lit(level)
        total, kept, weight = sizes.agg(
            F.sum("source_size"), F.sum(F.when(capped, full)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        new = (total - (kept or 0)) / weight if weight else level or 0.0
        if level is not None and new <= level * (1 + 1e-12):
            break
        level = new
    return sizes.withColumn("target", F.least(full.cast("double"), F.col("weight") * F.lit(float(level))))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_times: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes every document.

    Returns one row per row of ``docs``: doc_id, source, size (words), source_size,
    target, virtual_finish (of the first copy), copies and taken (copies times
    size). Copies are whole documents: the one in which a source reaches its
    target is taken if more than half of it lies before the target, so a source
    misses it by half a document at most. Documents without words take no room
    and are taken once. Rows that share a doc_id queue together, in order of
    size, and reruns agree."""
    steps = Steps(docs.sparkSession, "mix")
    sized = steps.cut(docs.select("doc_id", "source", n_words().alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("turn")))
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    goals = steps.cut(targets(sums.join(cycled_weights(sums, weights).withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s"), most_times))

    part = F.pmod(F.shiftright("turn", 40), F.lit(RANGES)).cast("int")
    sized = sized.withColumn("part", part)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.groupBy("source", "part").agg(F.sum("size").alias("_n")).select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("start")
    )
    starts = starts.join(goals.withColumnRenamed("source", "_s"), F.col("_source").eqNullSafe(F.col("_s"))).drop("_s", "weight")
    own = Window.partitionBy("source", "part").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queue = sized.withColumn("_upto", F.sum("size").over(own)).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))
    )
    upto = F.col("start") + F.col("_upto")
    copies = F.when(F.col("size") == 0, 1).otherwise(
        F.greatest(F.lit(0), F.least(F.lit(most_times), F.floor((F.col("target") - upto + F.col("size") / 2) / F.col("source_size")) + 1))
    ).cast("int")
    return queue.select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("target") > 0, upto / F.col("target")).otherwise(0.0).alias("virtual_finish"), copies.alias("copies"),
    ).withColumn("taken", F.col("copies") * F.col("size"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_times: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: ``docs`` with a row for every copy taken, sorted by the
    added column ``virtual_finish`` over all partitions. Rows that share a
    doc_id are taken as often as the first of them."""
    plan = mix(docs, weights, most_times, seed).where("copies > 0").groupBy(F.col("doc_id").alias("_doc_id")).agg(
        F.min(F.struct("virtual_finish", "copies", (F.col("source_size") / F.col("target")).alias("lap"))).alias("_p")
    )
    again = F.transform(F.sequence(F.lit(0), F.col("_p.copies") - 1), lambda i: F.col("_p.virtual_finish") + i * F.coalesce("_p.lap", F.lit(0.0)))
    taken = docs.drop("virtual_finish").join(plan, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return taken.withColumn("virtual_finish", F.explode(again)).drop("_doc_id", "_p").repartitionByRange("virtual_finish", "doc_id").sortWithinPartitions("virtual_finish", "doc_id")
