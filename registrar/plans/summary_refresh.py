"""Refreshing one session's course enrolment summary.

Counts the session's registrations, merges them into the stored summary, and
publishes the next summary table by writing only that session's partition;
the other sessions' rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar import schemas
from registrar.operators import summary
from registrar.plans.runs import RunFolder, TablePart, run_id_for


def run_summary_refresh(
    spark: SparkSession,
    registrations: DataFrame,
    course_summary: DataFrame,
    summary_parts: list[TablePart],
    root: str,
    session: int,
    run_ts: str,
    source: str = "",
) -> DataFrame:
    """Publish the refreshed summary and return it (one row per key)."""
    folder = RunFolder(spark, root, run_id_for("summary_refresh", source, session, run_ts))
    groups = summary.enrolment_counts(registrations, session)
    written = summary.merge_summary(course_summary, groups, F.lit(run_ts).cast("timestamp_ntz"))
    written = folder.keep("written", written)
    nxt = summary.next_summary(course_summary, written).select(*schemas.COURSE_SUMMARY)
    published = folder.publish({"course_summary": nxt}, layered={"course_summary": (summary_parts, "session_id_fk", [session])})
    return published["course_summary"]
