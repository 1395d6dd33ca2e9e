"""Mixing sources to target weights along a time-varying curriculum.

Each source gets a share of the token budget by its weight and a schedule
that says how its share of the training stream rises or falls over time. The
integral of a schedule is the demand for the source up to a moment; inverting
it gives the moment at which a word of the source is due, and so a position
in training order for every document and every repeat of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.sources.scratch import written_once

#: Weights dealt to the sources in order, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
#: How much more of a source is due at the end of training than on average (negative: at the start), dealt likewise.
SLOPES = (-0.5, 0.0, 0.5)
#: A source is repeated at most so many times.
MAX_REPEATS = 3
#: Rows of a source that are put in order together.
SLICE_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``, ``place``.

    ``sizes`` has one row per source. All sizes together are shared out by
    weight; no target exceeds ``max_repeats`` times its source, and what is
    cut off goes to the others by weight. A source reaches its limit when the
    common level (words per unit of weight) passes ``limit / weight``, so in
    the order of that ratio the limited sources come first. Taking them out one
    by one raises the level that is left for the others until the first source
    below its limit; so the level sought is the highest of these.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    by_ratio = Window.orderBy("ratio", "place")
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    rows = (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(dealt, F.col("place") % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("weight_left"))
        .withColumn("level", F.max("level").over(everything))
    )
    target = F.least(F.col("limit"), F.col("level") * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"), "place")


def due_time(share: Column, slope: Column) -> Column:
    """When a source with density ``1 + slope * (2t - 1)`` over the time 0 to 1 has given this share of its words."""
    start = 1 - slope
    root = F.sqrt(start * start + 4 * slope * share)
    return 2 * share / (start + root)  # the quadratic's root in the form that also holds for a slope of 0


def training_schedule(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    slopes: Sequence[float] = SLOPES,
    max_repeats: int = MAX_REPEATS,
    seed: int = 42,
) -> DataFrame:
    """One row per document: its size, its source's size and target, the words taken, and its positions in training.

    Within a source, documents come in an order given by a hash of id, text
    length and seed, each taking up as many words as it has; the mix goes
    through them until the target is reached, from the start again if need
    be, and stops within the last document. So a source's taken words equal
    its target but for rounding, and reruns agree.

    Rows: ``doc_id, source, size, source_size, target, taken, positions``; a
    position runs from 0 to 1, one for each time that the document is begun.
    NULL or empty texts have size 0 and take nothing; a NULL source is a source
    of its own, the last; repeated rows each take their share; other columns
    are ignored.
    """
    rows = written_once(
        documents.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64("doc_id", F.length("text"), F.lit(seed)), 1).alias("order"),
        ),
        "word-counts",
    )
    # A source may hold most rows, so it is put in order in slices of the hash's range; only their sums meet.
    slices = 1 + rows.count() // SLICE_ROWS
    rows = rows.withColumn("slice", F.expr(f"`order` div {(1 << 63) // slices}"))
    sums = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    plan = sums.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("source").alias("of"), F.col("slice").alias("at"), "slice_start", "source_size", "target", "place"
    )
    inside = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("slice_start") + F.coalesce(F.col("before"), F.lit(0))
    demand = F.round("target").cast("long")
    rounds = F.floor(demand / F.greatest("source_size", F.lit(1))).cast("long")
    rest = demand - rounds * F.col("source_size")
    slope = F.element_at(F.array(*[F.lit(float(s)) for s in slopes]), F.col("place") % len(slopes) + 1)
    return (
        rows.withColumn("before", F.sum("size").over(inside))
        .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
        .withColumn("start", start)
        .withColumn("taken", rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start"))))
        .withColumn("starts", F.transform(F.sequence(F.lit(0), F.lit(max_repeats)), lambda r: F.col("start") + r * F.col("source_size")))
        .withColumn("starts", F.when(F.col("taken") > 0, F.filter("starts", lambda word: word < demand)).otherwise(F.array().cast("array<bigint>")))
        .withColumn("positions", F.transform("starts", lambda word: due_time(F.least(F.lit(1.0), word / F.col("target")), slope)))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "positions")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mix of the sources takes, in training order."""
    schedule = training_schedule(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    position = F.get("positions", F.lit(0)).alias("position")
    return schedule.select("doc_id", "size", "source_size", "target", "taken", position).orderBy("position", "doc_id")
