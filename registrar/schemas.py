"""Column lists of the stored tables and logs, in their published order."""

from __future__ import annotations

REGISTRATION_SHEET = [
    "student_number",
    "full_name",
    "level",
    "sex",
    "session_name",
    "student_faculty",
    "student_department",
    "course_code",
    "course_title",
    "course_unit",
    "course_department",
    "course_status",
    "programme",
]
REGISTRATION_LANDING = ["row_seq", "source_file", "run_session", "exported_ts", "landed_ts"]

ADMISSION_SHEET = [
    "matric_number",
    "full_name",
    "faculty",
    "department",
    "gender",
    "date_of_birth",
    "mode_of_entry",
    "programme",
    "utme_no",
]
ADMISSION_LANDING = ["row_seq", "source_file", "run_session", "landed_ts"]

CLEANED = [
    "row_seq",
    "matric_no",
    "firstname",
    "surname",
    "middlename",
    "level_id",
    "mode_id",
    "gender",
    "semester_id",
    "course_status",
    "student_faculty",
]

STAGING = CLEANED + [
    "student_department",
    "course_title",
    "course_code",
    "course_department",
    "course_unit",
    "faculty_id",
    "departments_id",
    "course_id",
    "programme_id",
    "result_session_id",
    "remark",
]

COURSES = ["_id", "title", "code", "unit", "dept_id_fk", "lev_id_fk", "last_mod_by", "last_mod_ts"]

STUDENTS = [
    "_id",
    "matricno",
    "surname",
    "firstname",
    "middlename",
    "gender_id",
    "dob",
    "nationality",
    "session_admitted_id_fk",
    "faculty_id_fk",
    "department_id_fk",
    "programme_id_fk",
    "mode_id",
    "is_new",
    "is_new_level",
    "is_afm",
    "previous_dept",
    "point_system",
    "prev_session_admitted_id_fk_ch",
    "remark",
    "utme_no",
]

STUDENT_TYPES = {
    "_id": "bigint",
    "matricno": "string",
    "surname": "string",
    "firstname": "string",
    "middlename": "string",
    "gender_id": "string",
    "dob": "date",
    "nationality": "string",
    "session_admitted_id_fk": "bigint",
    "faculty_id_fk": "bigint",
    "department_id_fk": "bigint",
    "programme_id_fk": "bigint",
    "mode_id": "int",
    "is_new": "int",
    "is_new_level": "int",
    "is_afm": "int",
    "previous_dept": "bigint",
    "point_system": "int",
    "prev_session_admitted_id_fk_ch": "bigint",
    "remark": "string",
    "utme_no": "string",
}

ENROLMENTS = [
    "student_id_fk",
    "session_id_fk",
    "semester_id_fk",
    "lev_id_fk",
    "has_registered",
    "last_mod_by",
    "last_mod_ts",
    "key",
    "matricno",
    "academic_status",
    "remark",
    "is_new",
]

ACCOUNTS = ["username", "user_type", "sq_id_fk", "is_new", "is_authenticated", "created_ts"]
NEW_ACCOUNTS = ["username", "initial_secret", "secret_source"] + ACCOUNTS[1:]

REGISTRATIONS = [
    "student_id_fk",
    "student_dept_id_fk",
    "course_id_fk",
    "course_dept_id_fk",
    "course_faculty_id_fk",
    "course_code",
    "course_units",
    "level_id_fk",
    "semester_id_fk",
    "status",
    "date_registered",
    "session_id_fk",
    "ca",
    "exam",
    "result",
    "grade_id_fk",
    "is_approved",
    "is_unreg",
    "key",
    "is_new",
]

SUMMARY_GROUP = ["course_id_fk", "course_dept_id_fk", "student_dept_id_fk", "session_id_fk", "semester_id_fk"]
SUMMARY_KEY = ["course_id_fk", "course_dept_id_fk", "student_dept_id_fk", "session_id_fk"]
COURSE_SUMMARY = [
    "course_id_fk",
    "course_dept_id_fk",
    "student_dept_id_fk",
    "session_id_fk",
    "semester",
    "no_of_students",
    "no_of_results",
    "key",
    "last_mod_by",
    "last_mod_ts",
    "is_new",
    "is_afm",
    "old_course_dept_id_fk",
]

DEPARTMENT_EVENTS = ["matricno", "row_seq", "previous_dept_id", "previous_dept_name", "new_dept_id", "new_dept_name"]

AUDIT = ["log", "matricno", "row_seq", "code", "reason"]
AUDIT_LOGS = [
    "new_courses",
    "department_changes",
    "skipped_students",
    "skipped_enrolments",
    "account_fallbacks",
    "skipped_registrations",
    "unknown_courses",
]

# Target tables of a registration import, in the order its report lists them.
IMPORT_TABLES = ["courses", "staging", "students", "enrolments", "accounts", "registrations", "course_summary"]
