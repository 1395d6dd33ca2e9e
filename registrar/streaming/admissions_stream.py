"""Applying admission lines to the student master as they land.

A line may land after a line with a larger ``row_seq`` for the same student,
so a student's state cannot simply be advanced by each arriving line. Each
micro-batch instead replays, for the students it touches only, all of their
landed lines in ``row_seq`` order on top of their stored row, with the same
operators as the batch upsert. The result for those students replaces the
earlier one (newest batch id wins), so after any arrival order the master
equals the batch upsert over all lines.

Ids of new students are kept in a registry the first time a student is seen,
so replays never renumber a student. State folders:

- ``landed``: every admission line once (by ``row_seq``);
- ``ids``: matric number to assigned id of students the stream inserted;
- ``students``: replayed student rows, tagged with the batch id;
- ``changes``: field-change log of replayed students, tagged with the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registrar import schemas
from registrar.functions.text import is_blank, strip
from registrar.operators import admissions
from registrar.operators.ordering import assign_ids
from registrar.operators.students import one_per_matricno, typed_students
from registrar.plans.runs import ScratchFolder, _read_or_none
from registrar.sources.sheets import append_new_lines, land_admission_lines


class AdmissionsStreamState:
    def __init__(self, spark: SparkSession, root: str, students: DataFrame, faculties, departments, programmes):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = one_per_matricno(students)
        self.dims = (faculties, departments, programmes)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def apply(self, batch: DataFrame, epoch: int) -> None:
        spark = self.spark
        append_new_lines(spark, land_admission_lines(batch), self.path("landed"))
        touched = batch.where(~is_blank("matric_number")).select(strip("matric_number").alias("matricno")).distinct()
        landed = spark.read.parquet(self.path("landed"))
        lines = landed.join(touched, strip(landed["matric_number"]) == touched["matricno"], "left_semi")
        conformed = admissions.conform_admissions(lines, *self.dims, F.col("run_session"))
        keep = ScratchFolder(spark, self.root).keep
        applied = keep("applied", admissions.applied_rows(admissions.accepted_rows(conformed), self.base))
        patched = admissions.patch_students(applied, self.base)
        patched = keep("patched", self._stable_ids(patched, keep))
        patched.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(self.path("students"))
        changes = admissions.field_change_log(applied)
        # Replayed students' log entries replace their earlier ones; a student
        # with no change in this replay still gets a marker row.
        marked = changes.unionByName(
            touched.select(
                "matricno",
                F.lit(None).cast("long").alias("row_seq"),
                F.lit(None).cast("string").alias("field"),
                F.lit(None).cast("string").alias("old"),
                F.lit(None).cast("string").alias("new"),
            )
        )
        marked.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(self.path("changes"))

    def _stable_ids(self, patched: DataFrame, keep) -> DataFrame:
        registry = _read_or_none(self.spark, self.path("ids"))
        inserted = patched.where(F.col("action") == admissions.INSERTED)
        if registry is None:
            known = inserted.limit(0).select("matricno", "_id")
        else:
            known = registry.select("matricno", F.col("_id").alias("_known_id"))
        if registry is not None:
            inserted = inserted.join(known, "matricno", "left")
            fresh = inserted.where(F.col("_known_id").isNull()).drop("_known_id")
            kept = inserted.where(F.col("_known_id").isNotNull()).withColumn("_id", F.col("_known_id")).drop("_known_id")
            top = self.base.select(F.max("_id").alias("m")).unionByName(registry.select(F.max("_id").alias("m")))
        else:
            fresh, kept = inserted, inserted.limit(0)
            top = self.base.select(F.max("_id").alias("m"))
        base_id = top.select(F.coalesce(F.max("m"), F.lit(0)).cast("long")).scalar()
        order = fresh.withColumn("_order", F.col("_id"))
        numbered = assign_ids(order.drop("_id"), ["_order"], base_id).drop("_order")
        numbered = keep("numbered", numbered)
        numbered.select("matricno", "_id").write.mode("append").parquet(self.path("ids"))
        cols = schemas.STUDENTS + ["action"]
        updated = patched.where(F.col("action") != admissions.INSERTED)
        return updated.select(*cols).unionByName(kept.select(*cols)).unionByName(numbered.select(*cols))

    def students(self) -> DataFrame:
        """The master after every line applied so far."""
        replayed = _read_or_none(self.spark, self.path("students"))
        if replayed is None:
            return typed_students(self.base)
        latest = replayed.groupBy("matricno").agg(F.max_by(F.struct(*schemas.STUDENTS), "_epoch").alias("_s"))
        latest = latest.select("_s.*")
        kept = self.base.join(latest.select("matricno"), "matricno", "left_anti")
        return typed_students(kept).unionByName(typed_students(latest))

    def field_changes(self) -> DataFrame:
        log = _read_or_none(self.spark, self.path("changes"))
        if log is None:
            return self.spark.createDataFrame([], "matricno string, row_seq long, field string, old string, new string")
        last = log.groupBy("matricno").agg(F.max("_epoch").alias("_last"))
        current = log.join(last, "matricno").where(F.col("_epoch") == F.col("_last"))
        return current.where(F.col("field").isNotNull()).select("matricno", "row_seq", "field", "old", "new")


def start_admissions_upsert(
    state: AdmissionsStreamState, inbox: str, schema: str, checkpoint: str, files_per_batch: int = 1, once: bool = True
) -> StreamingQuery:
    source = state.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)
    writer = source.writeStream.foreachBatch(state.apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()
