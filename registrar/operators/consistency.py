"""Rules that the stored student records must keep between each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.codes import composite_key
from registrar.operators.summary import enrolment_counts


def _broken(rules: dict[str, Column]) -> Column:
    """The names of the rules that hold for a row, one row each."""
    names = F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])
    return F.explode(F.filter(names, lambda name: name.isNotNull())).alias("problem")


def _known(table: DataFrame, keys: dict[str, str], flag: str) -> DataFrame:
    """The table's distinct keys under the names they have elsewhere, with a flag that a left join leaves NULL."""
    return table.select(*[F.col(c).alias(name) for c, name in keys.items()]).distinct().withColumn(flag, F.lit(True))


def registration_problems(registrations: DataFrame, students: DataFrame, courses: DataFrame, departments: DataFrame, enrolments: DataFrame) -> DataFrame:
    same = {"student_id_fk": "student_id_fk", "session_id_fk": "session_id_fk"}
    rows = (
        registrations.select("key", "student_id_fk", "course_id_fk", "session_id_fk", "course_dept_id_fk", "course_units")
        .join(_known(students, {"_id": "student_id_fk"}, "_student"), "student_id_fk", "left")
        .join(_known(enrolments, same, "_enrolled"), list(same), "left")
        .join(_known(courses, {"_id": "course_id_fk"}, "_course"), "course_id_fk", "left")
        .join(_known(departments, {"id": "course_dept_id_fk"}, "_department"), "course_dept_id_fk", "left")
    )
    rules = {
        "student_missing": F.col("_student").isNull(),
        "course_missing": F.col("_course").isNull(),
        "not_enrolled": F.col("_enrolled").isNull(),
        "key_mismatch": ~F.col("key").eqNullSafe(composite_key("student_id_fk", "course_id_fk", "session_id_fk")),
        "course_department_missing": F.col("_department").isNull(),
        "zero_units": F.col("course_units") == 0,
    }
    return rows.select(_broken(rules), F.col("key").alias("record"))


def student_problems(students: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Students who were enrolled, but not in the session of their admission."""
    pairs = enrolments.select(F.col("student_id_fk").alias("_id"), F.col("session_id_fk").alias("session_admitted_id_fk"))
    enrolled = students.join(pairs.select("_id"), "_id", "left_semi")
    absent = enrolled.join(pairs, ["_id", "session_admitted_id_fk"], "left_anti")
    return absent.select(F.lit("admission_session_mismatch").alias("problem"), F.col("matricno").alias("record"))


def summary_problems(course_summary: DataFrame, registrations: DataFrame) -> DataFrame:
    """Summary rows that no fresh count of the registrations confirms."""
    fresh = enrolment_counts(registrations).withColumnRenamed("semester_id_fk", "semester")
    same = [course_summary[c].eqNullSafe(fresh[c]) for c in fresh.columns]
    return course_summary.join(fresh, same, "left_anti").select(F.lit("stale_summary").alias("problem"), F.col("key").alias("record"))


def check_student_records(
    registrations: DataFrame, students: DataFrame, courses: DataFrame, departments: DataFrame, enrolments: DataFrame, course_summary: DataFrame
) -> DataFrame:
    """Each record that breaks a rule, once per rule: ``problem`` and ``record`` (a key or a matric number)."""
    found = registration_problems(registrations, students, courses, departments, enrolments)
    found = found.unionByName(student_problems(students, enrolments)).unionByName(summary_problems(course_summary, registrations))
    return found.distinct()


# Reference SQL (DuckDB): records that break a rule, one row per record and rule.
CHECK_STUDENT_RECORDS_SQL = r"""
WITH counts AS (
    SELECT course_id_fk, course_dept_id_fk, student_dept_id_fk, session_id_fk, semester_id_fk,
           COUNT(DISTINCT student_id_fk) AS students,
           COUNT(DISTINCT CASE WHEN regexp_full_match(result, '[0-9]+') THEN student_id_fk END) AS results
    FROM registrations GROUP BY ALL
)
SELECT 'student_missing' AS problem, key AS record FROM registrations r
WHERE NOT EXISTS (FROM students s WHERE s._id = r.student_id_fk)
UNION SELECT 'course_missing', key FROM registrations r
WHERE NOT EXISTS (FROM courses c WHERE c._id = r.course_id_fk)
UNION SELECT 'not_enrolled', key FROM registrations r
WHERE NOT EXISTS (FROM enrolments e WHERE e.student_id_fk = r.student_id_fk AND e.session_id_fk = r.session_id_fk)
UNION SELECT 'key_mismatch', key FROM registrations
WHERE key <> student_id_fk || ':' || course_id_fk || ':' || session_id_fk
UNION SELECT 'course_department_missing', key FROM registrations r
WHERE NOT EXISTS (FROM departments d WHERE d.id = r.course_dept_id_fk)
UNION SELECT 'zero_units', key FROM registrations WHERE course_units = 0
UNION SELECT 'admission_session_mismatch', matricno FROM students s
WHERE EXISTS (FROM enrolments e WHERE e.student_id_fk = s._id)
  AND NOT EXISTS (FROM enrolments e WHERE e.student_id_fk = s._id AND e.session_id_fk = s.session_admitted_id_fk)
UNION SELECT 'stale_summary', key FROM course_summary c
WHERE NOT EXISTS (FROM counts n WHERE n.course_id_fk = c.course_id_fk AND n.course_dept_id_fk IS NOT DISTINCT FROM c.course_dept_id_fk
    AND n.student_dept_id_fk IS NOT DISTINCT FROM c.student_dept_id_fk AND n.session_id_fk = c.session_id_fk
    AND n.semester_id_fk = c.semester AND n.students = c.no_of_students AND n.results = c.no_of_results)
"""
