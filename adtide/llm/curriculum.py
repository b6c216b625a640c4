"""Mixing sources to target weights along a training curriculum.

Each source has a weight that changes over training time, in phases of equal
length. The area under a source's schedule sets its share of all words. The
words a source must have delivered by any time follow from the same schedule, so
inverting that cumulative demand gives each document its position: a document
that starts after half of its source's target is read when half of the demand
has arisen. Documents are then range-sorted by position.

Running totals within a source go over fixed buckets of a hash first and inside
the buckets second, so that a source with most of the documents is dealt over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.work import WORD_PATTERN

#: Weights of the first, second and third source in each phase, and so on in turn; their means are 3, 1 and 2.
PHASES = ((4.0, 1.0, 1.0), (3.0, 1.0, 2.0), (2.0, 1.0, 3.0))


def source_targets(sizes: DataFrame, share: float, cap: float, phases: Sequence[Sequence[float]]) -> DataFrame:
    """Words to take per source, from ``source_key`` and ``source_size``; one row per source.

    All targets together make ``share`` times all sizes. No target exceeds
    ``cap`` times its source's size: what is above goes to the others by
    weight. With the sources ordered by how soon they reach their cap, the
    level that the others share follows from running sums.
    """
    turn = len(phases[0])
    means = [sum(phase[i] for phase in phases) / len(phases) for i in range(turn)]
    in_order = Window.orderBy(F.col("source_key") == "", "source_key")
    number = (F.row_number().over(in_order) - 1) % turn
    weighed = sizes.select("*", number.alias("slot")).withColumn("weight", F.element_at(F.array(*map(F.lit, means)), F.col("slot") + 1))
    limit = F.col("source_size") * cap
    by_fill = Window.orderBy(limit / F.col("weight"), "source_key")
    earlier, everywhere = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    leveled = weighed.withColumn("level", left / weights)
    fits = F.when(F.col("level") * F.col("weight") <= limit * (1 + 1e-12), F.col("level"))
    final = F.max(fits).over(everywhere)
    return leveled.withColumn("target", F.coalesce(F.least(limit, final * F.col("weight")), limit)).select(
        "source_key", "source_size", "slot", "target"
    )


def time_of(done: Column, slot: Column, phases: Sequence[Sequence[float]]) -> Column:
    """Training time, 0 to 1, at which a source's demand has reached the fraction ``done`` of its target."""
    when = F.lit(None).cast("double")
    for i in range(len(phases[0])):
        knots = list(accumulate((phase[i] / sum(p[i] for p in phases) for phase in phases), initial=0.0))
        inverse = F.lit(1.0)
        for k in reversed([k for k in range(len(phases)) if knots[k + 1] > knots[k]]):
            inside = (F.lit(k) + (done - knots[k]) / (knots[k + 1] - knots[k])) / len(phases)
            inverse = F.when(done < knots[k + 1], inside).otherwise(inverse)
        when = F.when(slot == i, inverse).otherwise(when)
    return when


def plan_mix(
    docs: DataFrame,
    keep: Sequence[str] | None = None,
    share: float = 1.5,
    cap: int = 2,
    phases: Sequence[Sequence[float]] = PHASES,
) -> DataFrame:
    """How often and when training reads each document; one row per row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. The result has ``doc``
    (a struct of the columns ``keep``, by default all), ``size`` (words of the
    text), ``source_size``, ``target``, ``taken`` (words read, repeats counted)
    and ``positions`` (training times between 0 and 1, one per reading, the
    first one first). Sources are weighed in code-point order, a null source
    last. A document is read once more as long as its middle lies before the
    source's target, so a source misses its target by half a document at most.
    Null and empty texts have size 0 and are not read. The order within a
    source follows a hash of id and text, so reruns agree; repeated rows count
    each on their own. An empty table gives an empty result.
    """
    order = F.xxhash64("doc_id", "text")
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in keep or docs.columns)).alias("doc"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        order.alias("place"),
        F.shiftrightunsigned(order, 52).alias("bucket"),
    )
    buckets = rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = source_targets(buckets.groupBy("source_key").agg(F.sum("bucket_size").alias("source_size")), share, cap, phases)
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0))).join(sources, "source_key")
    inside = Window.partitionBy("source_key", "bucket").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("bucket_start") + F.sum("size").over(inside) - F.col("size")
    placed = rows.join(starts.drop("bucket_size"), ["source_key", "bucket"]).withColumn("start", start)
    readings = F.transform(F.sequence(F.lit(0), F.lit(cap - 1)), lambda n: n * F.col("source_size") + F.col("start"))
    read = F.filter(readings, lambda at: (F.col("size") > 0) & (at + F.col("size") / 2 < F.col("target")))
    return placed.withColumn("read", read).select(
        "doc",
        "size",
        "source_size",
        "target",
        (F.size("read") * F.col("size")).alias("taken"),
        F.transform("read", lambda at: time_of(at / F.col("target"), F.col("slot"), phases)).alias("positions"),
        "place",
    )


def training_sequence(plan: DataFrame) -> DataFrame:
    """The documents in the order training reads them, each as often as it is read."""
    return (
        plan.select("doc", "place", F.explode("positions").alias("position"))
        .orderBy("position", "place")
        .select("doc.*")
    )
