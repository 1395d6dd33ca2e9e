"""Continuous landing of sheet lines and a running course-demand count.

Lines arrive as files in an inbox folder. Each micro-batch is landed with
``foreachBatch``: lines whose ``row_seq`` is already stored are skipped, so a
micro-batch replayed after a failure, a re-delivered line, or a line landing
weeks late never yields a second row and is never refused. Progress lives in
the query's checkpoint folder; a restart continues from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registrar.functions import codes
from registrar.functions.text import code_key, is_blank, strip
from registrar.sources.sheets import append_new_lines, land_registration_lines

DEMAND_KEY = ["course_key", "run_session", "semester_id"]


def start_registration_ingest(
    spark: SparkSession, inbox: str, schema: str, target: str, checkpoint: str, files_per_batch: int = 1, once: bool = True
) -> StreamingQuery:
    """Land every registration line file arriving in ``inbox`` into ``target``."""

    def land(batch: DataFrame, epoch: int) -> None:
        append_new_lines(batch.sparkSession, land_registration_lines(batch), target)

    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)
    writer = source.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def demand_lines(source: DataFrame) -> DataFrame:
    """Lines with a student number and a course code, keyed by course, session and semester."""
    valid = source.where(~is_blank("student_number") & ~is_blank("course_code"))
    return valid.select(
        code_key("course_code").alias("course_key"),
        F.col("run_session").cast("int").alias("run_session"),
        codes.semester_code("session_name").cast("int").alias("semester_id"),
        strip("student_number").alias("student"),
        "row_seq",
    )


def _append_with_epoch(target: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(target)

    return write


def start_course_demand(
    spark: SparkSession, inbox: str, schema: str, out: str, checkpoint: str, files_per_batch: int = 1, once: bool = True
) -> list[StreamingQuery]:
    """Two stateful streams: distinct lines and distinct students per course key.

    Each deduplicates on its own key in the state store (no watermark: late
    lines are always counted), then counts per course key; every micro-batch
    appends the groups it changed, tagged with the batch id.
    """
    queries = []
    for name, key in (("lines", ["row_seq"]), ("students", DEMAND_KEY + ["student"])):
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)
        counts = demand_lines(source).dropDuplicates(key).groupBy(*DEMAND_KEY).agg(F.count(F.lit(1)).alias(name))
        writer = (
            counts.writeStream.outputMode("update")
            .foreachBatch(_append_with_epoch(f"{out}/{name}"))
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start())
    return queries


def course_demand(spark: SparkSession, out: str) -> DataFrame:
    """Latest counts per course key from the demand streams' outputs."""

    def latest(name: str) -> DataFrame:
        df = spark.read.parquet(f"{out}/{name}")
        return df.groupBy(*DEMAND_KEY).agg(F.max_by(name, "_epoch").alias(name))

    both = latest("students").join(latest("lines"), DEMAND_KEY, "full")
    return both.select(
        *DEMAND_KEY, F.coalesce("students", F.lit(0)).cast("long").alias("students"), F.coalesce("lines", F.lit(0)).cast("long").alias("lines")
    )
