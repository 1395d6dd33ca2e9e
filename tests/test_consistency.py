"""One made-up record for each rule between the tables, beside records that keep all rules."""

from __future__ import annotations

import pytest

from registrar.jobs import registration
from registrar.operators import consistency
from tests.compare import assert_same, duckdb_rows

REGISTRATION = "student_id_fk long, student_dept_id_fk long, course_id_fk long, course_dept_id_fk long, session_id_fk long, semester_id_fk int, course_units int, result string, key string"
SUMMARY = "course_id_fk long, course_dept_id_fk long, student_dept_id_fk long, session_id_fk long, semester int, no_of_students long, no_of_results long, key string"


def test_each_rule_finds_its_record(spark):
    registrations = [
        (1, 5, 3, 5, 16, 1, 2, "60", "1:3:16"),
        (9, 5, 3, 5, 16, 1, 2, "", "9:3:16"),
        (1, 5, 8, 5, 16, 1, 2, "", "1:8:16"),
        (1, 5, 3, 5, 15, 1, 2, "", "1:3:15"),
        (2, 5, 3, None, 16, 1, 2, "", "2:3:16"),
        (2, 5, 4, 7, 16, 1, 0, "", "2:4:16"),
        (2, 5, 5, 5, 16, 2, 1, "", "2:5:15"),
        (2, 5, 5, 5, 16, 2, 1, "", "2:5:15"),
    ]
    summary = [(3, 5, 5, 16, 1, 2, 1, "3:5:5:16"), (3, None, 5, 16, 1, 1, 0, "3:None:5:16"), (5, 5, 5, 16, 2, 2, 0, "5:5:5:16")]
    students = spark.createDataFrame([(1, "N1", 16), (2, "N2", 15), (3, "N3", 12)], "_id long, matricno string, session_admitted_id_fk long")
    courses, departments = spark.createDataFrame([(3,), (4,), (5,)], "_id long"), spark.createDataFrame([(5,)], "id long")
    enrolments = spark.createDataFrame([(1, 16), (2, 16), (9, 16)], "student_id_fk long, session_id_fk long")
    found = consistency.check_student_records(
        spark.createDataFrame(registrations, REGISTRATION), students, courses, departments, enrolments, spark.createDataFrame(summary, SUMMARY)
    )
    assert sorted(map(tuple, found.collect())) == [
        ("admission_session_mismatch", "N2"),
        ("course_department_missing", "2:3:16"),
        ("course_department_missing", "2:4:16"),
        ("course_missing", "1:8:16"),
        ("key_mismatch", "2:5:15"),
        ("not_enrolled", "1:3:15"),
        ("stale_summary", "5:5:5:16"),
        ("student_missing", "9:3:16"),
        ("zero_units", "2:4:16"),
    ]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_records_equal_reference_sql(spark, data_root, tables):
    names = ["registrations", "students", "courses", "departments", "enrolments", "course_summary"]
    columns, rows = duckdb_rows(f"{data_root}/{tables}", consistency.CHECK_STUDENT_RECORDS_SQL, names)
    assert_same(registration.check_student_records(spark, f"{data_root}/{tables}"), columns, rows)
