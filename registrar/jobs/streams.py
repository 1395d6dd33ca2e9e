"""Streaming jobs over a folder of stored tables.

The landed line tables are replayed as a stream: Spark first writes them into
an inbox folder as several files in landing order (the way workbooks arrive),
then a Structured Streaming query consumes the inbox a few files per
micro-batch until it is drained (``availableNow``). Inbox, state and stream
progress live under the session's checkpoint folder, keyed by the input
folder, so running a job again resumes from its saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar import schemas
from registrar.plans.runs import RunFolder, run_id_for
from registrar.session import work_root
from registrar.sources.tables import read_table, tables_state
from registrar.streaming import admissions_stream, landing_stream

INBOX_FILES = 16
FILES_PER_BATCH = 4


def _inbox(spark: SparkSession, tables_dir: str, table: str, job: str, *stored: str) -> tuple[str, str, object]:
    root = f"{work_root(spark)}/registrar/streams/{job}"
    folder = RunFolder(spark, root, run_id_for(job, tables_state(spark, tables_dir, table, *stored)))
    lines = read_table(spark, tables_dir, table)
    folder.keep("inbox", lines.repartitionByRange(INBOX_FILES, "landed_ts"))
    return folder.dir, folder.done["inbox"], lines.schema


def registration_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed registration table kept by the ingest stream, one row per row_seq."""
    run_dir, inbox, schema = _inbox(spark, tables_dir, "registration_rows", "registration_stream_ingest")
    target = f"{run_dir}/landed"
    q = landing_stream.start_registration_ingest(
        spark, inbox, schema, target, f"{run_dir}/checkpoint", FILES_PER_BATCH
    )
    q.awaitTermination()
    return spark.read.parquet(target).select(*schemas.REGISTRATION_LANDING, *schemas.REGISTRATION_SHEET)


def stream_course_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running distinct students and lines per course key, session and semester."""
    run_dir, inbox, schema = _inbox(spark, tables_dir, "registration_rows", "stream_course_demand")
    out = f"{run_dir}/out"
    for q in landing_stream.start_course_demand(spark, inbox, schema, out, f"{run_dir}/checkpoint", FILES_PER_BATCH):
        q.awaitTermination()
    return landing_stream.course_demand(spark, out)


def admissions_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student master after every admission line, applied per student in sheet order."""
    run_dir, inbox, schema = _inbox(spark, tables_dir, "admission_rows", "admissions_stream_upsert", "students", "faculties", "departments", "programmes")
    state = admissions_stream.AdmissionsStreamState(
        spark,
        f"{run_dir}/state",
        read_table(spark, tables_dir, "students"),
        read_table(spark, tables_dir, "faculties"),
        read_table(spark, tables_dir, "departments"),
        read_table(spark, tables_dir, "programmes"),
    )
    q = admissions_stream.start_admissions_upsert(state, inbox, schema, f"{run_dir}/checkpoint", FILES_PER_BATCH)
    q.awaitTermination()
    return state.students()
