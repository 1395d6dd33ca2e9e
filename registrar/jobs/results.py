"""Jobs on recorded results and enrolments over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.operators import results
from registrar.sources.tables import read_table


def student_cgpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's grade point average per session and so far."""
    return results.student_cgpa(read_table(spark, tables_dir, "registrations"), read_table(spark, tables_dir, "students"))


def gender_results_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap between women's and men's results in each session."""
    return results.gender_results_by_session(read_table(spark, tables_dir, "registrations"), read_table(spark, tables_dir, "students"))


def cohort_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who of each entry cohort is still enrolled, moves up, repeats or is gone, by session."""
    return results.cohort_progression(read_table(spark, tables_dir, "enrolments"))


def outstanding_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses that students failed and have not passed since, for advisers to register them again."""
    return results.outstanding_courses(read_table(spark, tables_dir, "registrations"), read_table(spark, tables_dir, "students"))


def course_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rates of each course by session, and how they change."""
    return results.course_pass_rates(read_table(spark, tables_dir, "registrations"))
