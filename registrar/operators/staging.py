"""Cleaning and staging of course-registration sheet lines.

A batch is the landed lines of one session's workbooks, one line per
``row_seq``. Staging derives every coded value with Column expressions and
resolves names against the reference dimensions with equi-joins on
normalised keys, all in one pass over the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar import schemas
from registrar.functions import codes
from registrar.functions.text import (
    cap_first,
    code_key,
    is_blank,
    norm,
    norm_or_empty,
    strip,
    token,
    tokens,
)
from registrar.operators.lookup import (
    course_lookup,
    department_lookup,
    faculty_lookup,
    programme_lookup,
)
from registrar.functions.text import sql_norm
from registrar.operators.ordering import assign_ids, drop_copies, first_per_key, max_or_zero


def registration_batch(rows: DataFrame, session: int) -> DataFrame:
    """One session's sheet lines, each ``row_seq`` once (re-deliveries are copies).

    When a line was exported and landed stays behind: nothing reads it from
    here on, and it would be a good part of what a shuffled line takes.
    """
    batch = rows.where(F.col("run_session") == session).drop("run_session", "exported_ts", "landed_ts")
    if "programme" not in batch.columns:
        batch = batch.withColumn("programme", F.lit(None).cast("string"))
    return drop_copies(batch)


def has_student_number(c: Column | str = "student_number") -> Column:
    """False for a matric number that is NULL, blank or '0' once stripped."""
    s = strip(c)
    return s.isNotNull() & ~s.isin("", "0")


def cleaned_lines(batch: DataFrame) -> DataFrame:
    """Cleaned values of each line with a student number, raw sheet columns kept."""
    names = tokens("full_name")
    return batch.where(has_student_number()).select(
        "row_seq",
        "source_file",
        strip("student_number").alias("matric_no"),
        cap_first(token(names, 0)).alias("firstname"),
        F.upper(token(names, 1)).alias("surname"),
        cap_first(token(names, 2)).alias("middlename"),
        codes.level_code("level").alias("level_id"),
        codes.entry_mode("level").alias("mode_id"),
        codes.gender_label("sex").alias("gender"),
        codes.semester_code("session_name").alias("semester_id"),
        codes.status_code("course_status").alias("course_status"),
        codes.faculty_text("student_faculty").alias("student_faculty"),
        F.col("level").alias("level_raw"),
        "student_department",
        "course_title",
        "course_code",
        "course_department",
        "course_unit",
        "programme",
        F.col("course_status").alias("course_status_raw"),
    )


def clean_registration_values(batch: DataFrame) -> DataFrame:
    return cleaned_lines(batch).select(*schemas.CLEANED)


def discover_courses(batch: DataFrame, departments: DataFrame, courses: DataFrame, run_ts: Column) -> DataFrame:
    """Catalogue rows for course codes the batch uses but the catalogue lacks.

    Each new code comes from its earliest line whose course department
    resolves. Returns the new rows plus ``row_seq`` of that source line.
    """
    lines = batch.where(~is_blank("course_code")).withColumn("_key", code_key("course_code"))
    known = courses.where(F.col("code").isNotNull()).select(code_key("code").alias("_key")).distinct()
    unseen = lines.join(known, "_key", "left_anti")
    depts = department_lookup(departments).select("department_key", "department_id")
    candidates = unseen.join(depts, norm("course_department") == F.col("department_key"), "inner").select(
        "_key", "row_seq", "course_code", "course_title", "course_unit", "department_id"
    )
    first = first_per_key(candidates, ["_key"], "row_seq")
    code = strip("course_code")
    rows = first.select(
        "row_seq",
        F.coalesce(strip("course_title"), F.lit("")).alias("title"),
        code.alias("code"),
        codes.decimal_units("course_unit").alias("unit"),
        F.col("department_id").alias("dept_id_fk"),
        codes.course_level(code).alias("lev_id_fk"),
        F.lit(codes.INSERT_ACTOR).alias("last_mod_by"),
        run_ts.cast("timestamp_ntz").alias("last_mod_ts"),
    )
    return assign_ids(rows, ["row_seq"], max_or_zero(courses, "_id")).select(*schemas.COURSES, "row_seq")


def stage_lines(
    batch: DataFrame,
    faculties: DataFrame,
    departments: DataFrame,
    programmes: DataFrame,
    courses: DataFrame,
    session: int,
) -> DataFrame:
    """Staged rows (``schemas.STAGING``) plus ``source_file`` and the raw level.

    ``courses`` must already include this batch's discovered codes.
    """
    fac = faculty_lookup(faculties)
    dep = department_lookup(departments).select("department_key", F.col("department_id").alias("departments_id"))
    crs = course_lookup(courses).select("code_key", "course_id")
    prg = programme_lookup(programmes)
    c = cleaned_lines(batch)
    staged = (
        c.join(fac, F.lower(c["student_faculty"]) == fac["faculty_key"], "left")
        .join(dep, norm(c["student_department"]) == dep["department_key"], "left")
        .join(crs, code_key(c["course_code"]) == crs["code_key"], "left")
        .join(prg, norm_or_empty(c["programme"]) == prg["programme_key"], "left")
    )
    required = ["matric_no", "firstname", "surname", "course_code", "course_title", "student_department"]
    complete = F.lit(True)
    for name in required:
        complete = complete & F.coalesce(F.col(name) != "", F.lit(False))
    return staged.select(
        *schemas.CLEANED,
        "student_department",
        "course_title",
        "course_code",
        "course_department",
        "course_unit",
        "faculty_id",
        "departments_id",
        "course_id",
        F.coalesce("programme_id", F.lit(0)).cast("long").alias("programme_id"),
        F.lit(session).cast("int").alias("result_session_id"),
        F.when(complete, "complete").otherwise("incomplete").alias("remark"),
        "source_file",
        "level_raw",
        "course_status_raw",
    )


def staging_rows(staged: DataFrame) -> DataFrame:
    return staged.select(*schemas.STAGING)


def quarantine_unresolved(staged: DataFrame) -> DataFrame:
    """Staged rows whose faculty or department did not resolve (the skipped-students log)."""
    return staged.where(F.col("faculty_id").isNull() | F.col("departments_id").isNull()).select(
        "row_seq",
        F.col("matric_no").alias("matricno"),
        "surname",
        "firstname",
        "middlename",
        "gender",
        F.col("student_faculty").alias("faculty_raw"),
        norm_or_empty("student_department").alias("department_raw"),
    )


def unknown_courses(staged: DataFrame) -> DataFrame:
    """Staged rows whose course code is not catalogued, even after discovery."""
    return staged.where(F.col("course_id").isNull()).select(
        "row_seq",
        F.col("matric_no").alias("matricno"),
        "course_code",
        F.when(is_blank("course_code"), "course_code_blank").otherwise("course_not_in_catalogue").alias("reason"),
    )


def unmatched_org_names(staged: DataFrame) -> DataFrame:
    """Distinct faculty and department names that failed lookup, with row counts."""
    fac = staged.where(F.col("faculty_id").isNull()).select(
        F.lit("faculty").alias("kind"), F.lower("student_faculty").alias("value")
    )
    dep = staged.where(F.col("departments_id").isNull()).select(
        F.lit("department").alias("kind"), norm_or_empty("student_department").alias("value")
    )
    return fac.unionByName(dep).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("rows"))


def distinct_student_levels(cleaned: DataFrame) -> DataFrame:
    """Each student's distinct levels with the first line of each, ranked in sheet order.

    The lines are first reduced to (student, level) pairs, so the ranking
    window only ever sees a handful of rows per student.
    """
    from pyspark.sql import Window

    pairs = cleaned.groupBy("matric_no", "level_id").agg(F.min("row_seq").alias("first_row_seq"))
    w = Window.partitionBy("matric_no").orderBy("first_row_seq")
    return pairs.withColumn("level_rank", F.row_number().over(w).cast("int"))


def admission_session(staged: DataFrame, session: int) -> DataFrame:
    """The run's session for entry levels (100, 200_DE, 300_DE), else NULL."""
    entry = norm_or_empty("level_raw").isin(*codes.ENTRY_LEVELS)
    return staged.select(
        "row_seq", "matric_no", F.when(entry, F.lit(session)).cast("int").alias("admission_session")
    )


def faculty_from_department(staged: DataFrame, departments: DataFrame) -> DataFrame:
    """Fill a missing faculty from the resolved department's faculty."""
    dep = departments.select(F.col("id").alias("departments_id"), F.col("faculty_id_fk").alias("_dept_faculty"))
    out = staged.select("row_seq", "faculty_id", "departments_id").join(dep, "departments_id", "left")
    return out.select(
        "row_seq",
        F.coalesce("faculty_id", "_dept_faculty").alias("faculty_id"),
        F.when(F.col("faculty_id").isNotNull(), "sheet")
        .when(F.col("_dept_faculty").isNotNull(), "department")
        .alias("faculty_source"),
    )


def sheet_quality_report(batch_lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Per workbook: lines, re-deliveries, and each defect the import meets.

    ``batch_lines`` are the session's landed rows before de-duplication.
    """
    per_line = batch_lines.groupBy("source_file", "row_seq").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(has_student_number().cast("int")).alias("_has_matric")
    )
    lines = per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("redelivered"),
        F.sum(1 - F.col("_has_matric")).cast("long").alias("blank_matric"),
    )
    per_student = staged.groupBy("source_file", "matric_no").agg(
        F.count_if(F.col("remark") == "incomplete").alias("_incomplete"),
        F.count_if(F.col("level_id").isNull()).alias("_unknown_level"),
        F.count_if(F.col("faculty_id").isNull()).alias("_no_faculty"),
        F.count_if(F.col("departments_id").isNull()).alias("_no_department"),
        F.count_if(F.col("course_id").isNull()).alias("_unknown_course"),
    )
    staged_stats = per_student.groupBy("source_file").agg(
        F.sum("_incomplete").alias("incomplete"),
        F.sum("_unknown_level").alias("unknown_level"),
        F.sum("_no_faculty").alias("no_faculty"),
        F.sum("_no_department").alias("no_department"),
        F.sum("_unknown_course").alias("unknown_course"),
        F.count("matric_no").alias("students"),
    )
    out = lines.join(staged_stats, "source_file", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "source_file",
        "lines",
        "redelivered",
        "blank_matric",
        *[
            F.coalesce(F.col(c).cast("long"), zero).alias(c)
            for c in ["incomplete", "unknown_level", "no_faculty", "no_department", "unknown_course", "students"]
        ],
    )


def _clean_values_sql(session: int = 16, raw: tuple[str, ...] = ()) -> str:
    from registrar.functions.text import SQL_SPACE, sql_cap_first, sql_norm, sql_strip

    def n(col: str) -> str:
        return sql_norm(f"coalesce({col}, '')")

    tok = f"string_split_regex({sql_strip('full_name')}, '{SQL_SPACE}+')"
    return f"""
WITH batch AS (
    SELECT * FROM registration_rows WHERE run_session = {session}
    QUALIFY row_number() OVER (PARTITION BY row_seq) = 1
),
lines AS (
    SELECT *, {sql_strip('student_number')} AS m, {tok} AS t FROM batch
    WHERE coalesce({sql_strip('student_number')}, '') NOT IN ('', '0')
)
SELECT row_seq, m AS matric_no,
       {sql_cap_first("coalesce(t[1], '')")} AS firstname,
       upper(coalesce(t[2], '')) AS surname,
       {sql_cap_first("coalesce(t[3], '')")} AS middlename,
       CAST(CASE {n('level')} WHEN '100' THEN 1 WHEN '200' THEN 2 WHEN '300' THEN 3 WHEN '400' THEN 4
            WHEN '500' THEN 5 WHEN '600' THEN 6 WHEN '200_de' THEN 2 WHEN '300_de' THEN 3 END AS INTEGER) AS level_id,
       CASE WHEN contains({n('level')}, 'de') THEN 2 ELSE 1 END AS mode_id,
       CASE {n('sex')} WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' ELSE 'NA' END AS gender,
       CASE WHEN {n('session_name')} IN ('', 'first') THEN 1 ELSE 2 END AS semester_id,
       CASE {n('course_status')} WHEN 'compulsory' THEN 'C' WHEN 'required' THEN 'R'
            WHEN 'external' THEN 'E' WHEN 'elective' THEN 'E' ELSE 'C' END AS course_status,
       coalesce({sql_strip('substr(student_faculty, 12)')}, '') AS student_faculty{''.join(f", {c}" for c in raw)}
FROM lines
"""


# Reference SQL (DuckDB): cleaned values of the current session's lines.
CLEAN_REGISTRATION_VALUES_SQL = _clean_values_sql()

# Reference SQL (DuckDB): each student's distinct levels ranked in sheet order.
DISTINCT_STUDENT_LEVELS_SQL = f"""
WITH clean AS ({CLEAN_REGISTRATION_VALUES_SQL}),
pairs AS (SELECT matric_no, level_id, MIN(row_seq) AS first_row_seq FROM clean GROUP BY matric_no, level_id)
SELECT matric_no, level_id, first_row_seq,
       CAST(row_number() OVER (PARTITION BY matric_no ORDER BY first_row_seq) AS INTEGER) AS level_rank
FROM pairs
"""


def _org_staged_sql(session: int = 16) -> str:
    """DuckDB: cleaned lines with their resolved faculty and department ids."""
    from registrar.functions.text import sql_norm

    clean = _clean_values_sql(session, ("student_department", "level AS level_raw"))
    return f"""
WITH clean AS ({clean}),
fac AS (SELECT {sql_norm('faculty')} AS k, MAX(id) AS faculty_id FROM faculties WHERE faculty IS NOT NULL GROUP BY 1),
dep AS (SELECT {sql_norm('title')} AS k, MAX(id) AS departments_id FROM departments WHERE title IS NOT NULL GROUP BY 1),
staged AS (
    SELECT c.*, fac.faculty_id, dep.departments_id FROM clean c
    LEFT JOIN fac ON lower(c.student_faculty) = fac.k
    LEFT JOIN dep ON {sql_norm('c.student_department')} = dep.k
)"""


# Reference SQL (DuckDB) for the org-unit checks of the current session's staged rows.
QUARANTINE_UNRESOLVED_SQL = (
    _org_staged_sql()
    + f"""
SELECT row_seq, matric_no AS matricno, surname, firstname, middlename, gender, student_faculty AS faculty_raw,
       coalesce({sql_norm('student_department')}, '') AS department_raw
FROM staged WHERE faculty_id IS NULL OR departments_id IS NULL
"""
)

UNMATCHED_ORG_NAMES_SQL = (
    _org_staged_sql()
    + f"""
SELECT kind, value, CAST(COUNT(*) AS BIGINT) AS rows FROM (
    SELECT 'faculty' AS kind, lower(student_faculty) AS value FROM staged WHERE faculty_id IS NULL
    UNION ALL
    SELECT 'department', coalesce({sql_norm('student_department')}, '') FROM staged WHERE departments_id IS NULL
) GROUP BY kind, value
"""
)

FACULTY_FROM_DEPARTMENT_SQL = (
    _org_staged_sql()
    + """
SELECT s.row_seq, coalesce(s.faculty_id, d.faculty_id_fk) AS faculty_id,
       CASE WHEN s.faculty_id IS NOT NULL THEN 'sheet' WHEN d.faculty_id_fk IS NOT NULL THEN 'department' END
           AS faculty_source
FROM staged s LEFT JOIN departments d ON d.id = s.departments_id
"""
)

ADMISSION_SESSION_SQL = (
    _org_staged_sql()
    + f"""
SELECT row_seq, matric_no,
       CAST(CASE WHEN {sql_norm("coalesce(level_raw, '')")} IN ('100', '200_de', '300_de') THEN 16 END AS INTEGER)
           AS admission_session
FROM staged
"""
)
