"""Grades of real students as study data in which nobody stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.operators.results import GRADE_POINTS, final_averages

#: Published rows are alike in gender, department and level with at least four others.
LEAST_ALIKE = 5
TRAITS = ["gender", "department", "level"]

#: Rows that one array stands for while counts are turned back into rows.
ROWS_AT_ONCE = 100_000


def student_profiles(registrations: DataFrame, students: DataFrame, departments: DataFrame, bands: tuple[tuple[int, int], ...] = GRADE_POINTS) -> DataFrame:
    """How many students with a grade average share gender, department, level and average: no row stands for one student."""
    people = students.select(F.col("_id").alias("student_id_fk"), F.when(F.col("gender_id").isin("Male", "Female"), F.col("gender_id")).alias("gender"), "department_id_fk")
    # Titles join the counts, not the students, so a department's id is looked up once for all of its students.
    counts = people.join(final_averages(registrations, bands), "student_id_fk").groupBy("gender", "department_id_fk", "level", "cgpa").agg(F.count("*").alias("students"))
    titles = departments.select(F.col("id").alias("department_id_fk"), F.col("title").alias("department"))
    return counts.join(titles, "department_id_fk", "left").groupBy(*TRAITS, "cgpa").agg(F.sum("students").alias("students"))


def hide_rare_traits(profiles: DataFrame, least: int = LEAST_ALIKE) -> DataFrame:
    """Blank the department of students with fewer than ``least`` alike, then the level, then leave them out.

    NULL counts as a value. Windows run over counted profiles, which grow with
    the departments, not with the students.
    """
    enough = F.sum("students").over(Window.partitionBy(*TRAITS)) >= least
    general = profiles.withColumn("department", F.when(enough, F.col("department")))
    general = general.withColumn("level", F.when(F.col("department").isNotNull() | enough, F.col("level")))
    kept = general.withColumn("_enough", enough).where("_enough")
    return kept.groupBy(*TRAITS, "cgpa").agg(F.sum("students").alias("students"))


def anonymous_rows(profiles: DataFrame) -> DataFrame:
    """One row per counted student under a random id.

    Rows are made from the counts, so neither their order nor their ids can
    lead back to a student.
    """
    blocks = profiles.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("students") - 1, F.lit(ROWS_AT_ONCE).cast("long"))).alias("_from"))
    rows = blocks.select(*TRAITS, "cgpa", F.explode(F.array_repeat(F.lit(0), F.least(F.lit(ROWS_AT_ONCE), F.col("students") - F.col("_from")).cast("int"))))
    return rows.select(F.uuid().alias("study_id"), "gender", "department", F.col("level").cast("int").alias("level"), "cgpa")


# Reference SQL (DuckDB): all but the random ids.
ANONYMISED_STUDY_DATA_SQL = """
WITH r AS (SELECT student_id_fk AS s, course_units AS u, CAST(result AS DOUBLE) AS v
           FROM registrations WHERE regexp_full_match(result, '[0-9]+') AND course_units > 0),
c AS (SELECT s, SUM(u) AS u, SUM(u * CASE WHEN v < 40 THEN 0 WHEN v < 45 THEN 1 WHEN v < 50 THEN 2 WHEN v < 60 THEN 3 WHEN v < 70 THEN 4 ELSE 5 END) AS p
      FROM r WHERE v <= 100 GROUP BY s),
a AS (SELECT CASE WHEN gender_id IN ('Male', 'Female') THEN gender_id END AS gender,
             (SELECT ANY_VALUE(title) FROM departments WHERE id = department_id_fk) AS department,
             (SELECT MAX(level_id_fk) FROM registrations WHERE student_id_fk = _id) AS level,
             ((200 * p + u) // (2 * u)) / 100 AS cgpa FROM students JOIN c ON s = _id),
d AS (SELECT * REPLACE (CASE WHEN COUNT(*) OVER (PARTITION BY gender, department, level) >= 5 THEN department END AS department) FROM a),
l AS (SELECT * REPLACE (CASE WHEN department IS NOT NULL OR COUNT(*) OVER (PARTITION BY gender, department, level) >= 5 THEN level END AS level) FROM d)
SELECT gender, department, CAST(level AS INTEGER) AS level, CAST(cgpa AS DOUBLE) AS cgpa FROM l
QUALIFY COUNT(*) OVER (PARTITION BY gender, department, level) >= 5
"""
