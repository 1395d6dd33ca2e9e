"""Averages, gender gaps and cohorts equal plain SQL on the same tables, and hand-traced cases."""

import pytest

from registrar.jobs import results as jobs
from registrar.operators import results
from tests.compare import assert_same, duckdb_rows

CASES = {
    "student_cgpa": (results.STUDENT_CGPA_SQL, ["registrations", "students"]),
    "gender_results_by_session": (results.GENDER_RESULTS_BY_SESSION_SQL, ["registrations", "students"]),
    "outstanding_courses": (results.OUTSTANDING_COURSES_SQL, ["registrations", "students"]),
    "course_pass_rates": (results.COURSE_PASS_RATES_SQL, ["registrations"]),
    "cohort_progression": (results.COHORT_PROGRESSION_SQL, ["enrolments"]),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, scale, name):
    sql, tables = CASES[name]
    cols, rows = duckdb_rows(f"{data_root}/{scale}", sql, tables)
    assert rows
    assert_same(getattr(jobs, name)(spark, f"{data_root}/{scale}").drop("p"), cols, rows, digits=7)


def test_averages_by_hand(spark):
    marks = [(1, 4, "70", 3), (1, 4, "39", 1), (1, 5, "0045", 2), (1, 5, "101", 9), (1, 5, "80", 0), (1, 5, "6O", 2), (1, 5, "60\n", 2), (1, 5, None, 2), (2, 4, "9" * 40, 3), (3, 4, "100", 2)]
    registrations = spark.createDataFrame(marks, "student_id_fk long, session_id_fk long, result string, course_units int")
    students = spark.createDataFrame([(1, "m1"), (2, "m2")], "_id long, matricno string")
    found = {tuple(r) for r in results.student_cgpa(registrations, students).collect()}
    assert found == {(1, "m1", 4, 4, 3.75, 4, 3.75), (1, "m1", 5, 2, 2.0, 6, 19 / 6), (3, None, 4, 2, 5.0, 2, 5.0)}


def test_gap_has_no_test_without_two_students_or_variance(spark):
    marks = [(1, 1, "50"), (1, 1, "70"), (2, 1, "40"), (3, 1, "40"), (1, 2, "50"), (4, 2, "50"), (2, 2, "40"), (3, 2, "40"), (5, 3, "9"), (2, 4, "30")]
    registrations = spark.createDataFrame(marks, "student_id_fk long, session_id_fk long, result string")
    students = spark.createDataFrame([(1, "Female"), (2, "Male"), (3, "Male"), (4, "Female"), (5, "female")], "_id long, gender_id string")
    found = {tuple(r) for r in results.gender_results_by_session(registrations, students).collect()}
    assert found == {(1, 1, 2, 60.0, 40.0, 20.0, None, None, None), (2, 2, 2, 50.0, 40.0, 10.0, None, None, None), (4, 0, 1, None, 30.0, None, None, None, None)}


def test_a_student_who_returns_is_not_gone(spark):
    rows = [(1, 1, 1), (1, 3, 1), (2, 1, 1), (2, 2, 2), (2, 2, 1), (3, 1, None), (3, 2, 2), (4, 4, 1)]
    found = results.cohort_progression(spark.createDataFrame(rows, "student_id_fk long, session_id_fk long, lev_id_fk int")).collect()
    assert {tuple(r) for r in found} == {
        (1, 1, 3, 3, 1.0, 0, 0, 0),
        (1, 2, 3, 2, 2 / 3, 1, 0, 0),
        (1, 3, 3, 1, 1 / 3, 0, 1, 2),
        (1, 4, 3, 0, 0.0, 0, 0, 3),
        (4, 4, 1, 1, 1.0, 0, 0, 0),
    }


def test_a_course_is_outstanding_until_it_is_passed(spark):
    marks = [(1, 7, 4, "39"), (1, 7, 5, "40"), (2, 7, 4, "12"), (2, 7, 5, "101"), (3, 7, 4, "30"), (3, 7, 5, "25"), (4, 7, 4, None), (5, 7, 4, "070"), (5, 7, 5, "8"), (6, 7, 5, "0")]
    registrations = spark.createDataFrame([(*m, f"ABC {m[2]}", "C") for m in marks], "student_id_fk long, course_id_fk long, session_id_fk long, result string, course_code string, status string")
    students = spark.createDataFrame([(2, "m2"), (3, "m3")], "_id long, matricno string")
    found = {tuple(r) for r in results.outstanding_courses(registrations, students).collect()}
    assert found == {(2, "m2", 7, "ABC 4", "C", 1, 12, 4, True), (3, "m3", 7, "ABC 5", "C", 2, 30, 5, False), (6, None, 7, "ABC 5", "C", 1, 0, 5, False)}
    rates = {r["session_id_fk"]: r for r in results.course_pass_rates(registrations).collect()}
    assert [(r["registered"], r["examined"], r["passed"]) for r in (rates[4], rates[5])] == [(5, 4, 1), (5, 4, 1)]
    assert (rates[4]["change"], rates[5]["change"]) == (None, 0.0)
