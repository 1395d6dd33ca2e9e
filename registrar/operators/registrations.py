"""Course registration facts from staged rows.

``registration_candidates`` resolves everything a staged course row needs
(student, owner, units, key, validation reason, stored flag) in one plan;
``register_courses``, ``validate_registrations`` and
``silent_duplicate_registrations`` are filters of it, so the three outputs
always partition the candidates exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar import schemas
from registrar.functions import codes
from registrar.functions.codes import composite_key
from registrar.functions.text import norm, strip, stripped_code_key
from registrar.operators.lookup import HIGHEST, LOWEST, course_lookup, department_lookup

SHEET = "sheet"
CATALOGUE = "catalogue"

#: What a registration takes from its staged row as it is.
CANDIDATE_VALUES = ("row_seq", "matric_no", "course_id", "course_code", "level_id", "semester_id", "course_status")


def course_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("course_id").isNotNull())


def _with_owner(rows: DataFrame, departments: DataFrame, courses: DataFrame) -> DataFrame:
    """Add ``course_dept_id``, ``course_faculty_id`` and ``owner_source`` to course rows.

    Only the small reference tables are joined, so the rows stay where they are.
    """
    dep = department_lookup(departments).select(
        F.col("department_key").alias("_sheet_key"), F.col("department_id").alias("_sheet_dept"), F.col("faculty_id_fk").alias("_sheet_fac")
    )
    cat = course_lookup(courses, pick=LOWEST, key_fn=stripped_code_key).select(
        F.col("code_key").alias("_cat_key"), F.col("dept_id_fk").alias("_cat_dept")
    )
    dep_fac = departments.select(F.col("id").alias("_cat_dept"), F.col("faculty_id_fk").alias("_cat_fac"))
    out = (
        rows.join(dep, norm(rows["course_department"]) == dep["_sheet_key"], "left")
        .join(cat, stripped_code_key(rows["course_code"]) == cat["_cat_key"], "left")
        .join(dep_fac, "_cat_dept", "left")
    )
    from_sheet = F.col("_sheet_key").isNotNull()
    from_cat = F.col("_cat_key").isNotNull()
    return out.select(
        *[rows[c] for c in rows.columns],
        F.when(from_sheet, F.col("_sheet_dept")).when(from_cat, F.col("_cat_dept")).cast("long").alias("course_dept_id"),
        F.when(from_sheet, F.col("_sheet_fac")).when(from_cat, F.col("_cat_fac")).cast("long").alias("course_faculty_id"),
        F.when(from_sheet, SHEET).when(from_cat, CATALOGUE).alias("owner_source"),
    )


def resolve_course_owner(staged: DataFrame, departments: DataFrame, courses: DataFrame) -> DataFrame:
    """Owning department and faculty: the sheet's course department, else the catalogue's."""
    rows = course_rows(staged).select("row_seq", "course_department", "course_code")
    return _with_owner(rows, departments, courses).drop("course_department", "course_code")


def _with_units(rows: DataFrame, courses: DataFrame) -> DataFrame:
    """Add ``course_units`` to course rows, joining only the catalogue."""
    cat = course_lookup(courses, pick=HIGHEST, key_fn=stripped_code_key).select(
        F.col("code_key").alias("_units_key"), F.col("unit").alias("_cat_unit")
    )
    out = rows.join(cat, stripped_code_key(rows["course_code"]) == cat["_units_key"], "left")
    sheet_units = codes.whole_units("course_unit")
    units = F.coalesce(F.nullif(sheet_units, F.lit(0)), F.col("_cat_unit"), F.lit(0))
    return out.select(*[rows[c] for c in rows.columns], units.cast("int").alias("course_units"))


def fill_course_units(staged: DataFrame, courses: DataFrame) -> DataFrame:
    """Credit units: the sheet's non-zero whole number, else the catalogue's units, else 0."""
    rows = course_rows(staged).select("row_seq", "course_code", "course_unit")
    return _with_units(rows, courses).select("row_seq", "course_units")


def _missing(c: str) -> Column:
    col = F.col(c)
    if c in ("matric_no", "course_code"):
        return col.isNull() | (col == "")
    return col.isNull()


def stored_keys_by_student(registrations: DataFrame, session: int) -> DataFrame:
    """The stored keys of one session as one list for each student id (text), at most a catalogue long."""
    keys = registrations.select("key").where(F.col("key").endswith(f":{session}"))
    return keys.groupBy(F.substring_index("key", ":", 1).alias("_owner")).agg(F.collect_set("key").alias("_stored_keys"))


def registration_candidates(
    staged: DataFrame,
    students: DataFrame,
    departments: DataFrame,
    courses: DataFrame,
    registrations: DataFrame,
    session: int,
    strict: bool = False,
) -> DataFrame:
    """Every staged course row with its student, owner, units, key, reason and stored flag.

    ``students`` is the master after this run's inserts and moves; ``courses``
    includes this batch's discoveries; ``registrations`` is as stored before
    the run. Everything that needs a row's sheet text is worked out before the
    rows are shuffled to their students, and the text stays behind. Students bring
    their stored keys along, so the rows are shuffled only once.
    """
    essential = ["matric_no", "course_id", "course_code", "level_id", "semester_id", "result_session_id"]
    missing = F.lit(False)
    for c in essential:
        missing = missing | _missing(c)
    if strict:
        # The strictest rule set also needs units, a status and a course
        # department the sheet names and the departments table knows.
        status = F.col("course_status_raw") if "course_status_raw" in staged.columns else F.lit(None).cast("string")
        for value in (F.col("course_unit"), status):
            missing = missing | value.isNull() | (strip(value) == "")
    rows = _with_units(_with_owner(course_rows(staged), departments, courses), courses).select(
        *CANDIDATE_VALUES, "course_dept_id", "course_faculty_id", "owner_source", "course_units", missing.alias("_missing")
    )
    ids = students.select(
        F.col("matricno").alias("matric_no"), F.col("_id").alias("_student_id"), F.col("department_id_fk").alias("_student_dept")
    )
    stored = stored_keys_by_student(registrations, session)
    known = ids.join(stored, ids["_student_id"].cast("string") == stored["_owner"], "left").drop("_owner")
    reason = (
        F.when(F.col("_missing"), "missing_essential_data")
        .when(F.col("_student_id").isNull(), "student_not_found")
        .when(F.col("owner_source").isNull(), "course_owner_not_found")
    )
    if strict:
        reason = F.coalesce(reason, F.when(F.col("owner_source") != SHEET, F.lit("course_department_unknown")))
    return (
        rows.join(known, "matric_no", "left")
        .withColumn("reason", reason)
        .withColumn(
            "key",
            F.when(F.col("_student_id").isNotNull(), composite_key("_student_id", "course_id", F.lit(session))),
        )
        .withColumn("_stored", F.coalesce(F.array_contains("_stored_keys", F.col("key")), F.lit(False)))
        .drop("_missing", "owner_source", "_stored_keys")
    )


def validate_registrations(candidates: DataFrame) -> DataFrame:
    """Rows rejected before insertion with the first rule each fails."""
    return candidates.where(F.col("reason").isNotNull()).select(
        "row_seq", F.col("matric_no").alias("matricno"), "reason"
    )


def _new_rows_in_turn(candidates: DataFrame) -> DataFrame:
    """The valid rows whose key is not stored yet; ``_turn`` numbers the rows of a key by row_seq."""
    turn = F.row_number().over(Window.partitionBy("key").orderBy("row_seq"))
    return candidates.where(F.col("reason").isNull() & ~F.col("_stored")).withColumn("_turn", turn)


def register_courses(candidates: DataFrame, session: int, run_ts: Column) -> DataFrame:
    """New registration facts: one per key not stored and not taken earlier in the batch."""
    winners = _new_rows_in_turn(candidates).where("_turn = 1")
    return winners.select(
        F.col("_student_id").cast("long").alias("student_id_fk"),
        F.col("_student_dept").cast("long").alias("student_dept_id_fk"),
        F.col("course_id").cast("long").alias("course_id_fk"),
        F.col("course_dept_id").alias("course_dept_id_fk"),
        F.col("course_faculty_id").alias("course_faculty_id_fk"),
        "course_code",
        "course_units",
        F.col("level_id").cast("int").alias("level_id_fk"),
        F.col("semester_id").cast("int").alias("semester_id_fk"),
        F.col("course_status").alias("status"),
        run_ts.cast("timestamp_ntz").alias("date_registered"),
        F.lit(session).cast("long").alias("session_id_fk"),
        F.lit("").alias("ca"),
        F.lit("").alias("exam"),
        F.lit("").alias("result"),
        F.lit(0).cast("long").alias("grade_id_fk"),
        F.lit(0).alias("is_approved"),
        F.lit(0).alias("is_unreg"),
        "key",
        F.lit(0).alias("is_new"),
    )


def silent_duplicate_registrations(candidates: DataFrame) -> DataFrame:
    """Valid rows dropped without a log because their key is stored or taken earlier."""
    stored = candidates.where(F.col("reason").isNull() & F.col("_stored"))
    later = _new_rows_in_turn(candidates).where("_turn > 1")
    return stored.select("row_seq", "key", F.lit("stored").alias("cause")).unionByName(
        later.select("row_seq", "key", F.lit("batch").alias("cause"))
    )


def cascade_department_to_registrations(
    registrations: DataFrame, students: DataFrame, events: DataFrame, session: int
) -> DataFrame:
    """Session ``session`` registrations of moved students carry their new department.

    Returns the whole table with a ``_moved`` flag marking rewritten rows
    whose department actually changed; rows of other sessions pass through.
    """
    latest = events.groupBy("matricno").agg(F.max_by("new_dept_id", "row_seq").alias("_new_dept"))
    moves = latest.join(students.select("matricno", "_id"), "matricno").select(
        F.col("_id").alias("student_id_fk"), "_new_dept"
    )
    current = registrations.where(F.col("session_id_fk") == session).join(moves, "student_id_fk", "left")
    moved = F.col("_new_dept").isNotNull()
    current = current.select(
        *[
            (F.when(moved, F.col("_new_dept")).otherwise(F.col(c)).cast("long").alias(c) if c == "student_dept_id_fk" else F.col(c))
            for c in schemas.REGISTRATIONS
        ],
        (moved & ~F.col("_new_dept").eqNullSafe(F.col("student_dept_id_fk"))).alias("_moved"),
    )
    others = registrations.where(~F.col("session_id_fk").eqNullSafe(F.lit(session))).select(
        *schemas.REGISTRATIONS, F.lit(False).alias("_moved")
    )
    return others.unionByName(current)


def resolve_owner_catalog_first(staged: DataFrame, departments: DataFrame, courses: DataFrame) -> DataFrame:
    """Department from the catalogue; faculty from the sheet's course department.

    A blank course department falls back to the faculty of the catalogue's
    department. Rows that cannot be resolved carry a reason and no faculty.
    """
    from registrar.functions.text import code_key, is_blank

    s = course_rows(staged)
    cat = course_lookup(courses, pick=HIGHEST, key_fn=code_key).select(
        F.col("code_key").alias("_cat_key"), F.col("dept_id_fk").alias("course_dept_id")
    )
    dep = department_lookup(departments).select("department_key", F.col("faculty_id_fk").alias("_sheet_fac"))
    dep_fac = departments.select(F.col("id").alias("course_dept_id"), F.col("faculty_id_fk").alias("_cat_fac"))
    out = (
        s.select("row_seq", "course_department", "course_code")
        .join(cat, code_key(s["course_code"]) == cat["_cat_key"], "left")
        .join(dep, norm(s["course_department"]) == dep["department_key"], "left")
        .join(dep_fac, "course_dept_id", "left")
    )
    named = ~is_blank("course_department")
    reason = F.when(named & F.col("department_key").isNull(), "course_department_unknown").when(
        ~named & F.col("_cat_fac").isNull(), "faculty_unknown"
    )
    faculty = F.when(reason.isNull(), F.when(named, F.col("_sheet_fac")).otherwise(F.col("_cat_fac")))
    return out.select(
        "row_seq",
        F.col("course_dept_id").cast("long"),
        faculty.cast("long").alias("course_faculty_id"),
        reason.alias("reason"),
    )


def apply_add_drop(registrations: DataFrame, adds: DataFrame, drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add and remove registrations by key; returns the next table and the drops that matched nothing.

    ``adds`` has the registrations columns; ``drops`` has a ``key`` column. A
    key both dropped and added ends up added.
    """
    kept = registrations.join(drops.select("key").distinct(), "key", "left_anti")
    fresh = adds.select(*schemas.REGISTRATIONS).join(kept.select("key"), "key", "left_anti")
    fresh = fresh.groupBy("key").agg(F.min(F.struct(*[c for c in schemas.REGISTRATIONS if c != "key"])).alias("_r"))
    fresh = fresh.select("key", "_r.*").select(*schemas.REGISTRATIONS)
    unmatched = drops.join(registrations.select("key"), "key", "left_anti")
    return kept.select(*schemas.REGISTRATIONS).unionByName(fresh), unmatched


def last_adds_and_drops(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Adds after the last drop of their key, and that drop of each key; ``candidates`` have an ``action``."""
    drops = candidates.where("action = 'drop' AND key IS NOT NULL").groupBy("key").agg(F.max("row_seq").alias("_dropped"))
    adds = candidates.where("action = 'add'").join(drops, "key", "left").where("_dropped IS NULL OR row_seq > _dropped")
    return adds.withColumn("_stored", F.col("_stored") & F.col("_dropped").isNull()), drops


def add_drop_log(actions: DataFrame, candidates: DataFrame) -> DataFrame:
    """``row_seq, action, reason`` of rejected adds, and of drops of unknown or, at that line, unregistered keys."""
    effective = candidates.where("key IS NOT NULL AND (action = 'drop' OR reason IS NULL)")
    before = F.lag("action").over(Window.partitionBy("key").orderBy("row_seq"))
    registered = F.coalesce(before == "add", F.col("_stored"))
    idle = effective.withColumn("_registered", registered).where("action = 'drop' AND NOT _registered")
    rejected = candidates.where("action = 'add' AND reason IS NOT NULL").select("row_seq", "action", "reason")
    no_student = candidates.where("action = 'drop' AND key IS NULL").select("row_seq", "action", F.lit("student_not_found").alias("reason"))
    no_course = actions.join(candidates.select("row_seq"), "row_seq", "left_anti")
    return (
        idle.select("row_seq", "action", F.lit("not_registered").alias("reason"))
        .unionByName(rejected)
        .unionByName(no_student)
        .unionByName(no_course.select("row_seq", "action", F.lit("student_or_course_unknown").alias("reason")))
    )
