"""Order-dependent building blocks: first row per key and dense new ids.

Sheet jobs are order dependent ("the first row creates the student"). Here
order is always an explicit column (``row_seq``), never the physical order of
a partition, so results do not depend on how Spark splits the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.sources.scratch import sent_whole_if_small, written_once


def first_per_key(df: DataFrame, keys: list[str], order: str, last: bool = False) -> DataFrame:
    """The row with the lowest (or highest) ``order`` value for each key.

    Written as an aggregate of a struct rather than a ranking window so the
    map side pre-reduces: a key holding a large share of all rows is cut down
    before the shuffle instead of landing whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    chooser = F.max_by if last else F.min_by
    picked = chooser(F.struct(*others), F.col(order)).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in others])


def assign_ids(df: DataFrame, order: list[str], base: Column, id_col: str = "_id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = base + 1, base + 2, ... following ``order`` (which must be unique).

    A global ``row_number`` would sort everything in one task. Instead rows are
    range-partitioned on the order, each partition is sorted, and its rows get
    their rank inside the partition; a per-partition count table (one row per
    partition, a size known up front) gives each partition's offset. Spark picks
    the ranges from a sample, so the split rows are written once: both the
    counts and the result must see the same split.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
    )
    ranged = written_once(ranged, "ids")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_part", "left")
    new_id = base.cast("long") + F.col("_offset") + F.col("_local") + 1
    return out.withColumn(id_col, new_id).drop("_part", "_local", "_offset")


def max_or_zero(df: DataFrame, column: str) -> Column:
    """Largest stored value of ``column`` (0 for an empty table) as a scalar subquery."""
    return df.select(F.coalesce(F.max(column), F.lit(0)).cast("long")).scalar()


def max_before(df: DataFrame, order: str, value: str, out: str = "_max_before", partitions: int | None = None) -> DataFrame:
    """For each distinct ``order`` value, the largest ``value`` among rows with a strictly smaller ``order``.

    A prefix maximum without a single-task sort: the rows are first reduced to
    one per distinct ``order`` value, range-partitioned on it, and each
    partition's running maximum is combined with the maxima of all earlier
    partitions (a table with one row per partition).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = df.groupBy(order).agg(F.max(value).alias("_v"))
    ranged = written_once(points.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id()), "ranges")
    part_max = ranged.groupBy("_part").agg(F.max("_v").alias("_pmax"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("_part", F.max("_pmax").over(earlier).alias("_carry"))
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("_v").over(within))
    joined = local.join(F.broadcast(carried), "_part", "left")
    return joined.select(order, F.greatest("_local", "_carry").alias(out))


def last_before(
    df: DataFrame, key: str, order: str, cols: list[str], prefix: str = "_before_", partitions: int | None = None
) -> DataFrame:
    """Add ``<prefix><c>``: the last non-NULL ``c`` among earlier rows (by ``order``) of the same key.

    Equivalent to ``last(c, ignorenulls=True)`` over ``Window.partitionBy(key)
    .orderBy(order).rowsBetween(unboundedPreceding, -1)``, without sending a
    whole key to one task. Rows are range-partitioned on (key, order), so a key
    holding a large share of the rows spans many partitions; each (partition,
    key) slice is scanned on its own, and the value carried into a slice comes
    from a summary with one row per (partition, key) slice. ``order`` must be
    unique within a key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = written_once(df.repartitionByRange(n, key, order).withColumn("_slice", F.spark_partition_id()), "slices")
    within = Window.partitionBy("_slice", key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.last(c, ignorenulls=True).over(within).alias(f"_in_{c}") for c in cols])
    slices = ranged.groupBy("_slice", key).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}") for c in cols]
    )
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("_slice", key, *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in cols])
    out = local.join(carried, ["_slice", key], "left")
    return out.select(
        *df.columns, *[F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(f"{prefix}{c}") for c in cols]
    )


def running_totals(df: DataFrame, group: str, order: str, value: str, partitions: int | None = None) -> DataFrame:
    """Add ``_running``, the sum of ``value`` up to each row of its group by ``order``, and ``_total``, that of the group.

    Rows are range-partitioned on (group, order), so a large group spans many
    tasks; what a slice carries over comes from a table with one row per slice
    and group. ``order`` must be unique within a group; NULL is a group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = written_once(df.repartitionByRange(n, group, order).withColumn("_slice", F.spark_partition_id()), "totals")
    slices = ranged.groupBy(F.col("_slice").alias("_of_slice"), F.col(group).alias("_of_group")).agg(F.sum(value).alias("_sum"))
    whole = Window.partitionBy("_of_group")
    earlier = whole.orderBy("_of_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("_of_slice", "_of_group", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry"), F.sum("_sum").over(whole).alias("_total"))
    within = Window.partitionBy("_slice", group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(within))
    carried = sent_whole_if_small(written_once(carried, "carried"))
    out = local.join(carried, (F.col("_slice") == F.col("_of_slice")) & F.col(group).eqNullSafe(F.col("_of_group")))
    return out.select(*df.columns, (F.col("_carry") + F.col("_local")).alias("_running"), "_total")


def drop_copies(df: DataFrame, order: str = "row_seq") -> DataFrame:
    """Each row once, for tables whose repeated rows are whole copies (re-delivered lines).

    A hash aggregate on every column, without a sort. Lines go to their task in
    blocks by ``order``: neighbours of a sheet share a student, names and
    departments, so kept together they compress far better in the shuffle and in
    all that is written from it. Only exact when rows sharing a key are identical
    in every column; otherwise use ``one_row_per``.
    """
    blocks = df.withColumn("_block", F.shiftright(order, 10))
    return blocks.repartition("_block").distinct().drop("_block")


def one_row_per(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where rows sharing a key are copies (re-delivered lines).

    A hash aggregate of the row as a struct: faster than ``dropDuplicates``
    (which sorts) and deterministic even if copies were to differ.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min(F.struct(*others)).alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
