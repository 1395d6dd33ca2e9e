"""Enrolment summaries per course, departments, session and semester.

Exact distinct counts are computed in two aggregation steps (first per group
and student, then per group) instead of two ``count(DISTINCT ...)``, which
Spark would plan as an ``Expand`` that triples the rows it shuffles. Both
steps aggregate partially on the map side, so a course taken by nearly every
student is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar import schemas
from registrar.functions import codes
from registrar.functions.codes import composite_key
from registrar.operators.ordering import one_row_per

UPDATED = "updated"
INSERTED = "inserted"


def _session_rows(registrations: DataFrame, session: int | None) -> DataFrame:
    if session is None:
        return registrations
    return registrations.where(F.col("session_id_fk") == session)


def enrolment_counts(registrations: DataFrame, session: int | None = None, counted: Column | None = None) -> DataFrame:
    """Distinct students and distinct students whose row passes ``counted`` per group.

    ``counted`` defaults to a numeric (all-digit) result.
    """
    counted = codes.is_numeric_result("result") if counted is None else counted
    rows = _session_rows(registrations, session)
    per_student = rows.groupBy(*schemas.SUMMARY_GROUP, "student_id_fk").agg(F.max(counted).alias("_counted"))
    return per_student.groupBy(*schemas.SUMMARY_GROUP).agg(
        F.count("student_id_fk").alias("no_of_students"),
        F.count(F.when(F.col("_counted"), F.col("student_id_fk"))).alias("no_of_results"),
    ).select(
        *[F.col(c).cast("int" if c == "semester_id_fk" else "long").alias(c) for c in schemas.SUMMARY_GROUP],
        "no_of_students",
        "no_of_results",
    )


def course_enrolment_summary(registrations: DataFrame, session: int | None = None) -> DataFrame:
    return enrolment_counts(registrations, session)


def recorded_result_summary(registrations: DataFrame, session: int | None = None) -> DataFrame:
    """As ``course_enrolment_summary`` but any non-NULL result counts."""
    return enrolment_counts(registrations, session, F.col("result").isNotNull())


def approx_course_enrolment_summary(registrations: DataFrame, session: int | None = None, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog distinct counts (Apache DataSketches): one aggregation, no distinct shuffle.

    Sketches merge map-side, so the shuffle carries one sketch per group and
    partition whatever the number of students. Small groups stay in the
    sketch's sparse (exact list) mode; with ``lg_config_k`` = 14 the relative
    standard error of large groups is about 0.8%.
    """
    rows = _session_rows(registrations, session)
    numeric = codes.is_numeric_result("result")

    def estimate(c: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))

    out = rows.groupBy(*schemas.SUMMARY_GROUP).agg(
        estimate(F.col("student_id_fk")).alias("no_of_students"),
        estimate(F.when(numeric, F.col("student_id_fk"))).alias("no_of_results"),
    )
    return out.select(
        *[F.col(c).cast("int" if c == "semester_id_fk" else "long").alias(c) for c in schemas.SUMMARY_GROUP],
        F.col("no_of_students").cast("long"),
        F.col("no_of_results").cast("long"),
    )


def result_coverage_by_department(registrations: DataFrame) -> DataFrame:
    """Registrations, students and numeric results per student department and session."""
    numeric = codes.is_numeric_result("result").cast("long")
    per_student = registrations.groupBy("student_dept_id_fk", "session_id_fk", "student_id_fk").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(numeric).alias("_numeric")
    )
    out = per_student.groupBy("student_dept_id_fk", "session_id_fk").agg(
        F.sum("_rows").alias("registrations"),
        F.count("student_id_fk").alias("students"),
        F.sum("_numeric").alias("numeric_results"),
        F.count(F.when(F.col("_numeric") > 0, F.col("student_id_fk"))).alias("students_with_result"),
    )
    return out.select(
        F.col("student_dept_id_fk").cast("long"),
        F.col("session_id_fk").cast("long"),
        F.col("registrations").cast("long"),
        F.col("students").cast("long"),
        F.col("numeric_results").cast("long"),
        F.col("students_with_result").cast("long"),
        (F.col("numeric_results") / F.col("registrations")).cast("double").alias("coverage"),
    )


def summary_rows(groups: DataFrame) -> DataFrame:
    """One row per summary key (groups without semester): the higher semester wins.

    ``_collided`` marks keys that had groups in both semesters.
    """
    best = F.max(F.struct("semester_id_fk", "no_of_students", "no_of_results")).alias("_best")
    out = groups.groupBy(*schemas.SUMMARY_KEY).agg(best, (F.count(F.lit(1)) > 1).alias("_collided"))
    return out.select(
        *schemas.SUMMARY_KEY,
        F.col("_best.semester_id_fk").alias("semester"),
        F.col("_best.no_of_students").alias("no_of_students"),
        F.col("_best.no_of_results").alias("no_of_results"),
        "_collided",
    )


def stored_summary(course_summary: DataFrame) -> DataFrame:
    """The stored summary, one row per key (repeated rows are copies)."""
    return one_row_per(course_summary, "key")


def merge_summary(course_summary: DataFrame, groups: DataFrame, run_ts: Column, insert_only: bool = False) -> DataFrame:
    """Rows written by merging fresh ``groups`` into the stored summary, with ``action``.

    Stored keys (matched on the four key columns, NULL matching NULL) take the
    fresh semester and counts; new keys are inserted. Stored rows without a
    group are not returned.
    """
    fresh = summary_rows(groups)
    stored = stored_summary(course_summary).select(
        *[F.col(c).alias(f"_s_{c}") for c in schemas.COURSE_SUMMARY]
    )
    on = [fresh[c].eqNullSafe(stored[f"_s_{c}"]) for c in schemas.SUMMARY_KEY]
    joined = fresh.join(stored, on, "left")
    if insert_only:
        joined = joined.where(F.col("_s_key").isNull())
    is_stored = F.col("_s_key").isNotNull()
    ts = run_ts.cast("timestamp_ntz")
    new_actor = F.when(F.col("_collided"), F.lit(codes.UPDATE_ACTOR)).otherwise(F.lit(codes.INSERT_ACTOR))

    def keep(c: str, new_value: Column) -> Column:
        return F.when(is_stored, F.col(f"_s_{c}")).otherwise(new_value)

    return joined.select(
        *[F.col(c).cast("long").alias(c) for c in schemas.SUMMARY_KEY],
        F.col("semester").cast("int").alias("semester"),
        F.col("no_of_students").cast("long").alias("no_of_students"),
        F.col("no_of_results").cast("long").alias("no_of_results"),
        keep("key", composite_key(*schemas.SUMMARY_KEY)).alias("key"),
        F.when(is_stored, F.lit(codes.UPDATE_ACTOR)).otherwise(new_actor).alias("last_mod_by"),
        ts.alias("last_mod_ts"),
        keep("is_new", F.lit(0)).cast("int").alias("is_new"),
        keep("is_afm", F.lit(0)).cast("int").alias("is_afm"),
        keep("old_course_dept_id_fk", F.lit(0)).cast("long").alias("old_course_dept_id_fk"),
        F.when(is_stored, F.lit(UPDATED)).otherwise(F.lit(INSERTED)).alias("action"),
    )


def next_summary(course_summary: DataFrame, written: DataFrame) -> DataFrame:
    """The whole summary after a merge: written rows replace their stored keys."""
    kept = stored_summary(course_summary).join(written.select("key"), "key", "left_anti")
    return kept.select(*schemas.COURSE_SUMMARY).unionByName(written.select(*schemas.COURSE_SUMMARY))


def emptied_summary_rows(summary: DataFrame, registrations: DataFrame, events: DataFrame, session: int) -> DataFrame:
    """Session rows of departments students left whose group no longer exists."""
    left_depts = events.select(F.col("previous_dept_id").alias("student_dept_id_fk")).where(
        F.col("student_dept_id_fk").isNotNull()
    ).distinct()
    live = enrolment_counts(registrations, session).select(*schemas.SUMMARY_KEY).distinct()
    candidates = summary.where(F.col("session_id_fk") == session).join(left_depts, "student_dept_id_fk", "left_semi")
    on = [candidates[c].eqNullSafe(live[c]) for c in schemas.SUMMARY_KEY]
    return candidates.join(live, on, "left_anti").select(*schemas.COURSE_SUMMARY)


# Reference SQL (DuckDB) over the stored registrations, all sessions.
COURSE_ENROLMENT_SUMMARY_SQL = """
SELECT course_id_fk, course_dept_id_fk, student_dept_id_fk, session_id_fk,
       CAST(semester_id_fk AS INTEGER) AS semester_id_fk,
       CAST(COUNT(DISTINCT student_id_fk) AS BIGINT) AS no_of_students,
       CAST(COUNT(DISTINCT CASE WHEN regexp_full_match(result, '[0-9]+') THEN student_id_fk END) AS BIGINT)
           AS no_of_results
FROM registrations
GROUP BY course_id_fk, course_dept_id_fk, student_dept_id_fk, session_id_fk, semester_id_fk
"""

RECORDED_RESULT_SUMMARY_SQL = """
SELECT course_id_fk, course_dept_id_fk, student_dept_id_fk, session_id_fk,
       CAST(semester_id_fk AS INTEGER) AS semester_id_fk,
       CAST(COUNT(DISTINCT student_id_fk) AS BIGINT) AS no_of_students,
       CAST(COUNT(DISTINCT CASE WHEN result IS NOT NULL THEN student_id_fk END) AS BIGINT) AS no_of_results
FROM registrations
GROUP BY course_id_fk, course_dept_id_fk, student_dept_id_fk, session_id_fk, semester_id_fk
"""

RESULT_COVERAGE_SQL = """
SELECT student_dept_id_fk, session_id_fk,
       CAST(COUNT(*) AS BIGINT) AS registrations,
       CAST(COUNT(DISTINCT student_id_fk) AS BIGINT) AS students,
       CAST(COUNT(*) FILTER (WHERE regexp_full_match(result, '[0-9]+')) AS BIGINT) AS numeric_results,
       CAST(COUNT(DISTINCT student_id_fk) FILTER (WHERE regexp_full_match(result, '[0-9]+')) AS BIGINT)
           AS students_with_result,
       CAST(COUNT(*) FILTER (WHERE regexp_full_match(result, '[0-9]+')) AS DOUBLE) / COUNT(*) AS coverage
FROM registrations
GROUP BY student_dept_id_fk, session_id_fk
"""


def student_course_load(registrations: DataFrame, session: int | None = None) -> DataFrame:
    """Courses and credit units registered per student, session and semester."""
    rows = _session_rows(registrations, session)
    out = rows.groupBy("student_id_fk", "session_id_fk", "semester_id_fk").agg(
        F.count(F.lit(1)).alias("courses"),
        F.count_distinct("course_id_fk").alias("distinct_courses"),
        F.sum("course_units").alias("units"),
    )
    return out.select(
        F.col("student_id_fk").cast("long"),
        F.col("session_id_fk").cast("long"),
        F.col("semester_id_fk").cast("int"),
        F.col("courses").cast("long"),
        F.col("distinct_courses").cast("long"),
        F.col("units").cast("long"),
    )


# Reference SQL (DuckDB): courses and units per student, session and semester.
STUDENT_COURSE_LOAD_SQL = """
SELECT student_id_fk, session_id_fk, CAST(semester_id_fk AS INTEGER) AS semester_id_fk,
       CAST(COUNT(*) AS BIGINT) AS courses, CAST(COUNT(DISTINCT course_id_fk) AS BIGINT) AS distinct_courses,
       CAST(SUM(course_units) AS BIGINT) AS units
FROM registrations
GROUP BY student_id_fk, session_id_fk, semester_id_fk
"""
