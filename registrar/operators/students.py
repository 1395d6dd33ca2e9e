"""Student master maintenance driven by a registration batch.

Insertion, department-move detection and the three department-move policies.
A batch may move one student several times; events compare each resolved row
with the student's previous one (an ordered scan that splits a student with
very many rows across tasks), seeded with the stored department.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar import schemas
from registrar.operators.ordering import assign_ids, first_per_key, last_before, max_or_zero

# Department-move policies.
KEEP_HISTORY = "history"
KEEP_SESSION = "keep_session"
OVERWRITE = "overwrite"

FRESHER_REMARK = "freshers from excel"
MOVE_REMARK = "dept_change"
DEFAULT_NATIONALITY = "Nigerian"
DEFAULT_POINT_SYSTEM = 5
#: Set to 0 for every new student.
FLAGS = ("is_new", "is_new_level", "is_afm")


def typed_students(df: DataFrame) -> DataFrame:
    """Students columns in published order and types; absent columns are NULL."""
    cols = []
    for name in schemas.STUDENTS:
        t = schemas.STUDENT_TYPES[name]
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(t).alias(name))
    return df.select(*cols)


def one_per_matricno(students: DataFrame) -> DataFrame:
    """The master with one row per matric number (the highest id if a number repeats)."""
    return first_per_key(students, ["matricno"], "_id", last=True).select(*students.columns)


def resolved_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("faculty_id").isNotNull() & F.col("departments_id").isNotNull())


def insert_students(staged: DataFrame, students: DataFrame, session: int) -> DataFrame:
    """New students from their first resolved staged row; ids continue the stored maximum."""
    known = students.select(F.col("matricno").alias("matric_no"))
    first = first_per_key(
        resolved_rows(staged).select(
            "matric_no", "row_seq", "surname", "firstname", "middlename", "gender", "faculty_id", "departments_id", "mode_id"
        ),
        ["matric_no"],
        "row_seq",
    )
    # Rows are reduced to one per student before they meet a master that is too large to send to them.
    first = first.join(known, "matric_no", "left_anti")
    rows = first.select(
        "row_seq",
        F.col("matric_no").alias("matricno"),
        "surname",
        "firstname",
        "middlename",
        F.col("gender").alias("gender_id"),
        F.lit(DEFAULT_NATIONALITY).alias("nationality"),
        F.lit(session).alias("session_admitted_id_fk"),
        F.col("faculty_id").alias("faculty_id_fk"),
        F.col("departments_id").alias("department_id_fk"),
        F.lit(0).alias("programme_id_fk"),
        "mode_id",
        *[F.lit(0).alias(c) for c in FLAGS],
        F.lit(DEFAULT_POINT_SYSTEM).alias("point_system"),
        F.lit(FRESHER_REMARK).alias("remark"),
    )
    with_ids = assign_ids(rows, ["row_seq"], max_or_zero(students, "_id"))
    return typed_students(with_ids)


def department_names(departments: DataFrame) -> DataFrame:
    return departments.select(F.col("id").alias("_dept_id"), F.col("title").alias("_dept_title"))


def detect_department_changes(staged: DataFrame, students: DataFrame, departments: DataFrame) -> DataFrame:
    """One event each time a resolved row puts a student in another department.

    A stored student's current department starts at the stored one (NULL
    included); a new student starts at its first resolved row.
    """
    stored = students.select(
        F.col("matricno").alias("matric_no"),
        F.col("department_id_fk").alias("_stored_dept"),
        F.lit(True).alias("_stored"),
    )
    rows = resolved_rows(staged).select("matric_no", "row_seq", "departments_id").join(stored, "matric_no", "left")
    # Previous resolved row of the same student (skew-safe ordered scan).
    rows = last_before(rows, "matric_no", "row_seq", ["departments_id", "row_seq"])
    is_first = F.col("_before_row_seq").isNull()
    stored_flag = F.coalesce(F.col("_stored"), F.lit(False))
    previous = F.when(is_first, F.when(stored_flag, F.col("_stored_dept")).otherwise(F.col("departments_id"))).otherwise(
        F.col("_before_departments_id")
    )
    changes = rows.withColumn("previous_dept_id", previous).where(
        ~F.col("departments_id").eqNullSafe(F.col("previous_dept_id"))
    )
    names = department_names(departments)
    prev_names = names.select(F.col("_dept_id").alias("previous_dept_id"), F.col("_dept_title").alias("previous_dept_name"))
    new_names = names.select(F.col("_dept_id").alias("departments_id"), F.col("_dept_title").alias("new_dept_name"))
    out = changes.join(prev_names, "previous_dept_id", "left").join(new_names, "departments_id", "left")
    return out.select(
        F.col("matric_no").alias("matricno"),
        "row_seq",
        F.col("previous_dept_id").cast("long"),
        F.coalesce("previous_dept_name", F.lit("")).alias("previous_dept_name"),
        F.col("departments_id").cast("long").alias("new_dept_id"),
        F.coalesce("new_dept_name", F.lit("")).alias("new_dept_name"),
    )


def last_moves(events: DataFrame) -> DataFrame:
    """Per student: the latest event's departments and the number of events."""
    latest = F.max_by(F.struct("new_dept_id", "previous_dept_id"), F.col("row_seq"))
    return events.groupBy("matricno").agg(latest.alias("_last"), F.count(F.lit(1)).alias("_moves"))


def apply_department_changes(
    stored: DataFrame,
    inserted: DataFrame,
    events: DataFrame,
    session: int,
    policy: str = KEEP_HISTORY,
) -> DataFrame:
    """The next student master after this batch's department moves.

    ``history`` (the import's rule) saves the previous department and
    admission session and restarts the student in session ``session``;
    ``keep_session`` saves both but keeps the admission session;
    ``overwrite`` only replaces the department.
    """
    everyone = typed_students(stored).withColumn("_was_stored", F.lit(True)).unionByName(
        typed_students(inserted).withColumn("_was_stored", F.lit(False))
    )
    moved = everyone.join(last_moves(events), "matricno", "left")
    has_move = F.col("_last").isNotNull()
    new_dept = F.col("_last.new_dept_id")
    prev_dept = F.col("_last.previous_dept_id")

    def on_move(value: Column, column: str) -> Column:
        return F.when(has_move, value).otherwise(F.col(column))

    updates: dict[str, Column] = {"department_id_fk": on_move(new_dept, "department_id_fk")}
    if policy in (KEEP_HISTORY, KEEP_SESSION):
        updates["previous_dept"] = on_move(prev_dept, "previous_dept")
    if policy == KEEP_HISTORY:
        single_stored = F.col("_was_stored") & (F.col("_moves") == 1)
        updates["prev_session_admitted_id_fk_ch"] = on_move(
            F.when(single_stored, F.col("session_admitted_id_fk")).otherwise(F.lit(session)),
            "prev_session_admitted_id_fk_ch",
        )
        updates["session_admitted_id_fk"] = on_move(F.lit(session), "session_admitted_id_fk")
        updates["point_system"] = on_move(F.lit(DEFAULT_POINT_SYSTEM), "point_system")
        updates["remark"] = on_move(F.lit(MOVE_REMARK), "remark")
    elif policy == KEEP_SESSION:
        updates["prev_session_admitted_id_fk_ch"] = on_move(
            F.col("session_admitted_id_fk"), "prev_session_admitted_id_fk_ch"
        )
    elif policy != OVERWRITE:
        raise ValueError(f"unknown department-move policy: {policy}")
    cols = [updates[c].alias(c) if c in updates else F.col(c) for c in schemas.STUDENTS]
    return typed_students(moved.select(*cols))


def backfill_students(
    batch: DataFrame,
    students: DataFrame,
    faculties: DataFrame,
    departments: DataFrame,
    session: int,
    programme_id: int = 44,
) -> DataFrame:
    """Students still missing after an import, from their first sheet line if it resolves.

    Unlike ``insert_students`` a later resolvable line does not help: only the
    student's earliest line is looked at.
    """
    from registrar.functions.text import norm
    from registrar.operators.lookup import department_lookup, faculty_lookup
    from registrar.operators.staging import cleaned_lines

    c = cleaned_lines(batch)
    known = students.select(F.col("matricno").alias("matric_no"))
    first = first_per_key(
        c.join(known, "matric_no", "left_anti").select(
            "matric_no", "row_seq", "surname", "firstname", "middlename", "gender", "mode_id", "student_faculty",
            "student_department",
        ),
        ["matric_no"],
        "row_seq",
    )
    fac = faculty_lookup(faculties)
    dep = department_lookup(departments).select("department_key", "department_id")
    resolved = (
        first.join(fac, F.lower(first["student_faculty"]) == fac["faculty_key"], "inner")
        .join(dep, norm(first["student_department"]) == dep["department_key"], "inner")
    )
    rows = resolved.select(
        "row_seq",
        F.col("matric_no").alias("matricno"),
        "surname",
        "firstname",
        "middlename",
        F.col("gender").alias("gender_id"),
        F.lit(DEFAULT_NATIONALITY).alias("nationality"),
        F.lit(session).alias("session_admitted_id_fk"),
        F.col("faculty_id").alias("faculty_id_fk"),
        F.col("department_id").alias("department_id_fk"),
        F.lit(programme_id).alias("programme_id_fk"),
        "mode_id",
        *[F.lit(0).alias(c) for c in (*FLAGS, "point_system")],
    )
    return typed_students(assign_ids(rows, ["row_seq"], max_or_zero(students, "_id")))
