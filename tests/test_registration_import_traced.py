"""A small registration import traced by hand, step by step.

All names, numbers and UTME values below are made up for the test.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from registrar import schemas
from registrar.plans.registration_import import RegistrationRun, StoredTables, run_registration_import

T = "2027-01-08 09:00:00"
TS = datetime.datetime(2027, 1, 8, 9, 0, 0)

STUDENT_DDL = (
    "_id bigint, matricno string, surname string, firstname string, middlename string, gender_id string, dob date, "
    "nationality string, session_admitted_id_fk bigint, faculty_id_fk bigint, department_id_fk bigint, "
    "programme_id_fk bigint, mode_id int, is_new int, is_new_level int, is_afm int, previous_dept bigint, "
    "point_system int, prev_session_admitted_id_fk_ch bigint, remark string, utme_no string"
)
REG_DDL = (
    "student_id_fk bigint, student_dept_id_fk bigint, course_id_fk bigint, course_dept_id_fk bigint, "
    "course_faculty_id_fk bigint, course_code string, course_units int, level_id_fk int, semester_id_fk int, "
    "status string, date_registered timestamp_ntz, session_id_fk bigint, ca string, exam string, result string, "
    "grade_id_fk bigint, is_approved int, is_unreg int, key string, is_new int"
)
SUMMARY_DDL = (
    "course_id_fk bigint, course_dept_id_fk bigint, student_dept_id_fk bigint, session_id_fk bigint, semester int, "
    "no_of_students bigint, no_of_results bigint, key string, last_mod_by string, last_mod_ts timestamp_ntz, "
    "is_new int, is_afm int, old_course_dept_id_fk bigint"
)
LINE_DDL = (
    "row_seq bigint, source_file string, run_session int, exported_ts timestamp_ntz, landed_ts timestamp_ntz, "
    "student_number string, full_name string, level string, sex string, session_name string, "
    "student_faculty string, student_department string, course_code string, course_title string, "
    "course_unit string, course_department string, course_status string"
)

SHEET = [
    (1, "N1", "ada bello", "200", "FEMALE", "First", "Faculty of Science", "Computer Science", "csc101", "0", None, "Required"),
    (2, "N2", "tunde ojo kay lee", "200_DE", "m", "Second", "Faculty of Arts", "English", "ENG 301", "-2", "English", "elective"),
    (3, "N2", "tunde ojo kay lee", "200_DE", "m", "First", "Faculty of Arts", "English", "eng301", "2", "English", None),
    (4, "N3", "chi", "100", "male", None, "Science", "Mathematics", "MAT101", "4", "Mathematics", None),
    (5, None, None, None, None, None, None, None, "MAT201", "3", "Mathematics", None),
    (6, "N4", "eve obi", "700", "female", "First", "Faculty of Science", "Mathematics", "MAT101", "4", "Mathematics", None),
    (7, "N1", "ada bello", "200", "female", "First", "Faculty of Science", "Computer Science", "XYZ999", "2", "Nowhere", None),
]


def _rows(spark, ddl, rows):
    return spark.createDataFrame(rows, ddl)


@pytest.fixture(scope="module")
def traced(spark):
    student = (1, "N1", "BELLO", "Ada", "", "Female", None, "Nigerian", 15, 1, 52, 0, 1, 0, 0, 0, None, 5, None, None, "UT1")
    tables = StoredTables(
        faculties=_rows(spark, "id bigint, faculty string", [(1, "Science"), (2, "Arts")]),
        departments=_rows(
            spark,
            "id bigint, title string, faculty_id_fk bigint",
            [(49, "Computer Science", 1), (52, "Mathematics", 1), (13, "English", 2)],
        ),
        programmes=_rows(spark, "id bigint, description string, dept_id_fk bigint", []),
        courses=_rows(
            spark,
            "_id bigint, title string, code string, unit int, dept_id_fk bigint, lev_id_fk int, last_mod_by string, "
            "last_mod_ts timestamp_ntz",
            [(1, "Intro", "CSC 101", 3, 49, 1, "654321", TS), (2, "Algebra", "MAT101", 4, 52, 1, "654321", TS)],
        ),
        students=_rows(spark, STUDENT_DDL, [student]),
        enrolments=_rows(
            spark,
            "student_id_fk bigint, session_id_fk bigint, semester_id_fk int, lev_id_fk int, has_registered int, "
            "last_mod_by string, last_mod_ts timestamp_ntz, key string, matricno string, academic_status string, "
            "remark string, is_new int",
            [],
        ),
        accounts=_rows(
            spark,
            "username string, user_type int, sq_id_fk bigint, is_new int, is_authenticated int, created_ts timestamp_ntz",
            [],
        ),
        registrations=_rows(
            spark,
            REG_DDL,
            [(1, 52, 2, 52, 1, "MAT101", 4, 2, 1, "C", TS, 16, "", "", "67", 0, 0, 0, "1:2:16", 0)],
        ),
        course_summary=_rows(spark, SUMMARY_DDL, [(2, 52, 52, 16, 1, 1, 1, "2:52:52:16", "654321", TS, 0, 0, 0)]),
    )
    # Every line has a course title; it sits between the code and the units.
    lines = _rows(spark, LINE_DDL, [(r[0], "book.xlsx", 16, TS, TS) + r[1:9] + ("Title",) + r[9:] for r in SHEET])
    return RegistrationRun(lines, tables, 16, F.lit(T).cast("timestamp_ntz"), keep=lambda name, df: df.checkpoint())


def test_new_courses(traced):
    rows = {r["code"]: r for r in traced.new_courses.collect()}
    assert set(rows) == {"ENG 301", "MAT201"}
    assert (rows["ENG 301"]["_id"], rows["ENG 301"]["unit"], rows["ENG 301"]["dept_id_fk"], rows["ENG 301"]["lev_id_fk"]) == (3, 2, 13, 1)
    assert (rows["MAT201"]["_id"], rows["MAT201"]["unit"], rows["MAT201"]["dept_id_fk"], rows["MAT201"]["lev_id_fk"]) == (4, 3, 52, 2)


def test_staging(traced):
    staged = {r["row_seq"]: r for r in traced.staging_rows.collect()}
    assert sorted(staged) == [1, 2, 3, 4, 6, 7]
    assert [s for s, r in staged.items() if r["remark"] == "incomplete"] == [4]
    n2 = staged[2]
    assert (n2["firstname"], n2["surname"], n2["middlename"], n2["gender"], n2["mode_id"]) == ("Tunde", "OJO", "Kay", "NA", 2)
    assert staged[4]["student_faculty"] == ""


def test_students(traced):
    students = {r["matricno"]: r for r in traced.students_next.collect()}
    n1 = students["N1"]
    assert (n1["department_id_fk"], n1["previous_dept"], n1["session_admitted_id_fk"], n1["prev_session_admitted_id_fk_ch"]) == (
        49,
        52,
        16,
        15,
    )
    assert n1["remark"] == "dept_change" and n1["faculty_id_fk"] == 1
    n2 = students["N2"]
    assert (n2["_id"], n2["firstname"], n2["surname"], n2["middlename"], n2["gender_id"], n2["mode_id"]) == (
        2,
        "Tunde",
        "OJO",
        "Kay",
        "NA",
        2,
    )
    assert students["N4"]["_id"] == 3
    assert "N3" not in students


def test_events_and_skipped_students(traced):
    events = traced.events.collect()
    assert [(e["matricno"], e["previous_dept_name"], e["new_dept_name"]) for e in events] == [
        ("N1", "Mathematics", "Computer Science")
    ]
    assert [r["matricno"] for r in traced.skipped_students.collect()] == ["N3"]


def test_enrolments(traced):
    enrolled = {r["key"]: r["lev_id_fk"] for r in traced.new_enrolments.collect()}
    assert enrolled == {"1:16": 2, "2:16": 2, "3:16": None}
    skipped = [(r["matricno"], r["reason"]) for r in traced.skipped_enrolments.collect()]
    assert skipped == [("N3", "student_not_found")]


def test_accounts(traced):
    accounts = {r["username"]: (r["initial_secret"], r["secret_source"]) for r in traced.new_accounts.collect()}
    assert accounts == {"N1": ("UT1", "utme_no"), "N2": ("OJO", "surname"), "N4": ("OBI", "surname")}


def test_registrations(traced):
    new = {r["key"]: r for r in traced.new_registrations.collect()}
    assert set(new) == {"1:1:16", "2:3:16"}
    a, b = new["1:1:16"], new["2:3:16"]
    assert (a["course_units"], a["course_dept_id_fk"], a["course_faculty_id_fk"], a["status"], a["semester_id_fk"]) == (3, 49, 1, "R", 1)
    assert (b["course_units"], b["course_dept_id_fk"], b["course_faculty_id_fk"], b["status"], b["semester_id_fk"]) == (2, 13, 2, "E", 2)
    dropped = [(r["row_seq"], r["cause"]) for r in traced.dropped_registrations.collect()]
    assert dropped == [(3, "batch")]
    skipped = sorted((r["row_seq"], r["reason"]) for r in traced.skipped_registrations.collect())
    assert skipped == [(4, "student_not_found"), (6, "missing_essential_data")]
    assert [r["row_seq"] for r in traced.unknown_courses.collect()] == [7]
    cascaded = {r["key"]: r["student_dept_id_fk"] for r in traced.registrations_next.collect()}
    assert cascaded["1:2:16"] == 49


def test_summary(traced):
    final = {r["key"]: (r["semester"], r["no_of_students"], r["no_of_results"]) for r in traced.summary_next.collect()}
    assert final == {"1:49:49:16": (1, 1, 0), "2:52:49:16": (1, 1, 1), "3:13:13:16": (2, 1, 0)}
    assert [r["key"] for r in traced.summary_deleted.collect()] == ["2:52:52:16"]


def test_audit_has_every_log(traced):
    logs = {r["log"] for r in traced.audit.collect()}
    assert logs == set(schemas.AUDIT_LOGS)
    assert "initial_secret" not in traced.audit.columns


def test_run_summary_counts(traced):
    counts = {(r["stage"], r["action"]): r["rows"] for r in traced.run_summary.collect()}
    assert len(counts) == 19
    assert counts[("courses", "inserted")] == 2
    assert counts[("staging", "skipped")] == 1
    assert counts[("registrations", "inserted")] == 2
    assert counts[("registrations", "dropped")] == 1
    assert counts[("course_summary", "deleted")] == 1


def test_rerun_on_published_tables_inserts_nothing(spark, traced, tmp_path):
    root = str(tmp_path / "store")
    first = run_registration_import(spark, traced.lines, traced.t, root, 16, T, source="traced")
    p = first.published
    published = StoredTables(
        traced.t.faculties,
        traced.t.departments,
        traced.t.programmes,
        p["courses"],
        p["students"],
        p["enrolments"],
        p["accounts"],
        p["registrations"],
        p["course_summary"],
    )
    second = RegistrationRun(traced.lines, published, 16, F.lit(T).cast("timestamp_ntz"))
    assert second.new_courses.count() == 0
    assert second.inserted_students.count() == 0
    assert second.new_enrolments.count() == 0
    assert second.new_accounts.count() == 0
    assert second.new_registrations.count() == 0
