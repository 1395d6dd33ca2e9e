"""Course enrolment summary jobs over a folder of stored tables.

``session`` (optional) restricts the counts to one session; ``run_ts``
defaults to the latest registration time in the table, so reruns stamp the
same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar import schemas
from registrar.operators import summary
from registrar.plans.registration_import import latest_time
from registrar.plans.runs import RunFolder, TablePart, job_store, run_id_for
from registrar.sources.tables import read_table, table_path, tables_state

CURRENT_SESSION = 16


def _registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registrations")


def _run_ts(registrations: DataFrame, run_ts) -> Column:
    if run_ts is None:
        return latest_time(registrations, "date_registered")
    if isinstance(run_ts, Column):
        return run_ts
    return F.lit(str(run_ts)).cast("timestamp_ntz")


def course_enrolment_summary(spark: SparkSession, tables_dir: str, session: int | None = None) -> DataFrame:
    """Distinct students, and distinct students with a numeric result, per group."""
    return summary.course_enrolment_summary(_registrations(spark, tables_dir), session)


def recorded_result_summary(spark: SparkSession, tables_dir: str, session: int | None = None) -> DataFrame:
    return summary.recorded_result_summary(_registrations(spark, tables_dir), session)


def approx_course_enrolment_summary(spark: SparkSession, tables_dir: str, session: int | None = None) -> DataFrame:
    return summary.approx_course_enrolment_summary(_registrations(spark, tables_dir), session)


def result_coverage_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.result_coverage_by_department(_registrations(spark, tables_dir))


def upsert_course_summary(spark: SparkSession, tables_dir: str, session: int | None = None, run_ts=None) -> DataFrame:
    """Summary rows written by the merge (stored keys updated, new keys inserted)."""
    regs = _registrations(spark, tables_dir)
    groups = summary.enrolment_counts(regs, session)
    return summary.merge_summary(read_table(spark, tables_dir, "course_summary"), groups, _run_ts(regs, run_ts))


def insert_only_course_summary(spark: SparkSession, tables_dir: str, session: int | None = None, run_ts=None) -> DataFrame:
    """Summary rows of keys not stored yet, added to the published summary."""
    regs = _registrations(spark, tables_dir)
    groups = summary.enrolment_counts(regs, session)
    stored = read_table(spark, tables_dir, "course_summary")
    new = summary.merge_summary(stored, groups, _run_ts(regs, run_ts), insert_only=True)
    # A run over the same tables is found again, so its rows are added once.
    folder = RunFolder(spark, job_store(spark, tables_dir, "insert_only_course_summary"), run_id_for(tables_state(spark, tables_dir, "registrations", "course_summary"), session, run_ts))
    rows = folder.keep("new_rows", new)
    folder.publish({"course_summary": rows.select(*schemas.COURSE_SUMMARY)}, appended={"course_summary": [TablePart(table_path(tables_dir, "course_summary"))]})
    return rows


def summary_refresh(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None) -> DataFrame:
    """Refresh one session's summary rows and return the whole next course summary.

    Only the session's partition is written (under the shared working
    folder); the other sessions are read where they are stored.
    """
    from registrar.plans.summary_refresh import run_summary_refresh
    from registrar.session import work_root

    regs = _registrations(spark, tables_dir)
    if run_ts is None:
        # One scalar: the latest registration time, as the other summary jobs use.
        latest = regs.agg(F.max("date_registered")).first()[0]
        run_ts = str(latest)
    stored = read_table(spark, tables_dir, "course_summary")
    parts = [TablePart(table_path(tables_dir, "course_summary"))]
    root = f"{work_root(spark)}/registrar/summary_refresh/{run_id_for(tables_dir)}"
    out = run_summary_refresh(spark, regs, stored, parts, root, session, str(run_ts), source=tables_state(spark, tables_dir, "registrations", "course_summary"))
    return out.select(*schemas.COURSE_SUMMARY).withColumn("session_id_fk", F.col("session_id_fk").cast("long"))


def student_course_load(spark: SparkSession, tables_dir: str, session: int | None = None) -> DataFrame:
    """Courses and credit units each student registered per session and semester."""
    return summary.student_course_load(_registrations(spark, tables_dir), session)
