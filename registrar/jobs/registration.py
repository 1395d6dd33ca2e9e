"""Registration-import jobs over a folder of stored tables.

Each function reads the landed registration lines and the stored tables from
``tables_dir`` and returns one step (or report) of a session's import, as the
step would run inside the whole import. ``session`` defaults to the current
session; ``run_ts`` (text or a Column) defaults to the landing time of the
batch's last line, which makes reruns reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar import schemas
from registrar.operators import consistency, lookup, staging, students
from registrar.operators import registrations as regs
from registrar.plans.registration_import import RegistrationRun, StoredTables
from registrar.plans.runs import RunFolder, TablePart, job_store, run_id_for
from registrar.functions.text import strip
from registrar.sources.tables import EXACT_CSV, read_table, table_path, tables_state

CURRENT_SESSION = 16


def _ts(run_ts: Column | str | None) -> Column | None:
    if run_ts is None or isinstance(run_ts, Column):
        return run_ts
    return F.lit(str(run_ts)).cast("timestamp_ntz")


def _scratch(spark: SparkSession):
    """Writes each step that later steps read once, under the shared working folder."""
    from registrar.plans.runs import ScratchFolder
    from registrar.session import work_root

    return ScratchFolder(spark, f"{work_root(spark)}/registrar").keep


def build_run(
    spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None, read_once: tuple[str, ...] = ()
) -> RegistrationRun:
    """A run that writes each step once, except those that the caller's result only reads once."""
    lines = read_table(spark, tables_dir, "registration_rows")
    write = _scratch(spark)

    def keep(step: str, df: DataFrame) -> DataFrame:
        return df if step in read_once else write(step, df)

    return RegistrationRun(lines, StoredTables.load(spark, tables_dir), session, _ts(run_ts), keep=keep)


def _published(spark: SparkSession, tables_dir: str, job: str, outputs: dict[str, DataFrame], *parameters, append: str | None = None) -> dict[str, DataFrame]:
    """What a job writes, published together in its own store; rows of ``append`` are added to the stored table.

    Returns the rows as written. The same job over the same tables writes once.
    """
    names = ("registration_rows", "add_drop_rows", *StoredTables.NAMES) if job == "apply_add_drop" else ("registration_rows", *StoredTables.NAMES)
    folder = RunFolder(spark, job_store(spark, tables_dir, job), run_id_for(job, tables_state(spark, tables_dir, *names), *parameters))
    written = {name: folder.keep(f"publish_{name}", df) for name, df in outputs.items()}
    folder.publish(outputs, appended={append: [TablePart(table_path(tables_dir, append))]} if append else None)
    return written


def clean_registration_values(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    """Cleaned student number, names, level, mode, gender, semester, status and faculty text."""
    run = build_run(spark, tables_dir, session)
    return staging.clean_registration_values(run.batch)


def discover_courses(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None) -> DataFrame:
    """Catalogue rows added for course codes the batch uses but the catalogue lacks."""
    run = build_run(spark, tables_dir, session, run_ts)
    return staging.discover_courses(run.batch, run.t.departments, run.t.courses, run.run_ts).select(*schemas.COURSES)


def _staged(run: RegistrationRun) -> DataFrame:
    t = run.t
    return staging.stage_lines(run.batch, t.faculties, t.departments, t.programmes, run.courses_next, run.session)


def stage_registrations(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    """The batch's staging rows: cleaned values, resolved ids and a completeness remark."""
    return staging.staging_rows(_staged(build_run(spark, tables_dir, session)))


def replace_staging(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    """Staging as published when each run replaces it with exactly its own batch."""
    rows = staging.staging_rows(_staged(build_run(spark, tables_dir, session)))
    return _published(spark, tables_dir, "replace_staging", {"staging": rows}, session)["staging"]


def quarantine_unresolved_students(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    return build_run(spark, tables_dir, session).skipped_students


def unknown_courses(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    return build_run(spark, tables_dir, session).unknown_courses


def unmatched_org_names(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    return staging.unmatched_org_names(build_run(spark, tables_dir, session).staged)


def distinct_student_levels(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    run = build_run(spark, tables_dir, session)
    return staging.distinct_student_levels(staging.clean_registration_values(run.batch))


def admission_session(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    run = build_run(spark, tables_dir, session)
    return staging.admission_session(staging.cleaned_lines(run.batch), session)


def faculty_from_department(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    run = build_run(spark, tables_dir, session)
    return staging.faculty_from_department(run.staged, run.t.departments)


def sheet_quality_report(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    run = build_run(spark, tables_dir, session)
    return staging.sheet_quality_report(run.session_lines, run.staged)


def org_unit_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = StoredTables.load(spark, tables_dir)
    return lookup.org_unit_lookup(t.faculties, t.departments, t.programmes, t.courses)


def insert_students(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    run = build_run(spark, tables_dir, session)
    return students.insert_students(run.staged, run.students_stored, session)


def detect_department_changes(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    run = build_run(spark, tables_dir, session)
    return students.detect_department_changes(run.staged, run.students_stored, run.t.departments)


def department_move_report(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    """Moves per (previous, new) department pair with titles, events and students."""
    events = build_run(spark, tables_dir, session).events
    out = events.groupBy("previous_dept_id", "new_dept_id").agg(
        F.first("previous_dept_name").alias("previous_dept_name"),
        F.first("new_dept_name").alias("new_dept_name"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("matricno").alias("students"),
    )
    return out.select("previous_dept_id", "new_dept_id", "previous_dept_name", "new_dept_name", "events", "students")


def apply_department_changes(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    return build_run(spark, tables_dir, session).moved_students(students.KEEP_HISTORY)


def move_department_keep_session(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    """The next student master under this rule, as published."""
    moved = build_run(spark, tables_dir, session).moved_students(students.KEEP_SESSION)
    return _published(spark, tables_dir, "move_department_keep_session", {"students": moved}, session)["students"]


def move_department_without_history(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    """The next student master under this rule, as published."""
    moved = build_run(spark, tables_dir, session).moved_students(students.OVERWRITE)
    return _published(spark, tables_dir, "move_department_without_history", {"students": moved}, session)["students"]


def backfill_students(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    """Students inserted for the lines that no import covered; they are added to the published master."""
    run = build_run(spark, tables_dir, session)
    rows = students.backfill_students(run.batch, run.t.students, run.t.faculties, run.t.departments, session)
    return _published(spark, tables_dir, "backfill_students", {"students": rows}, session, append="students")["students"]


def enrol_students(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None) -> DataFrame:
    from registrar.operators import enrolment

    run = build_run(spark, tables_dir, session, run_ts)
    return enrolment.enrol_students(run.staged, run.students_next, run.t.enrolments, session, run.run_ts)


def skipped_enrolments(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    from registrar.operators import enrolment

    run = build_run(spark, tables_dir, session)
    return enrolment.skipped_enrolments(run.staged, run.students_next, run.t.enrolments, session)


def cascade_department_to_registrations(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    run = build_run(spark, tables_dir, session)
    out = regs.cascade_department_to_registrations(run.t.registrations, run.students_next, run.events, session)
    return out.select(*schemas.REGISTRATIONS)


def resolve_course_owner(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    run = build_run(spark, tables_dir, session)
    return regs.resolve_course_owner(run.staged, run.t.departments, run.courses_next)


def resolve_owner_catalog_first(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    run = build_run(spark, tables_dir, session)
    return regs.resolve_owner_catalog_first(run.staged, run.t.departments, run.courses_next)


def fill_course_units(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    run = build_run(spark, tables_dir, session)
    return regs.fill_course_units(run.staged, run.courses_next)


def _candidates(run: RegistrationRun) -> DataFrame:
    return regs.registration_candidates(
        run.staged, run.students_next, run.t.departments, run.courses_next, run.t.registrations, run.session
    )


def validate_registrations(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    return regs.validate_registrations(_candidates(build_run(spark, tables_dir, session)))


def register_courses(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None) -> DataFrame:
    run = build_run(spark, tables_dir, session, run_ts)
    return regs.register_courses(_candidates(run), session, run.run_ts)


def silent_duplicate_registrations(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    return regs.silent_duplicate_registrations(_candidates(build_run(spark, tables_dir, session)))


def cascade_to_summary(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None) -> DataFrame:
    return build_run(spark, tables_dir, session, run_ts).summary_deleted


def consolidate_audit(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None) -> DataFrame:
    # A log takes three columns of the rejected candidates. Where these are not written, the others are never shuffled.
    return build_run(spark, tables_dir, session, run_ts, read_once=("candidates",)).audit


def export_import_logs(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None) -> DataFrame:
    """The logs of an import as CSV files with a header, a folder for each log, read back as they were logged."""
    folder = RunFolder(spark, job_store(spark, tables_dir, "export_import_logs"), run_id_for(tables_state(spark, tables_dir, "registration_rows", *StoredTables.NAMES), session, run_ts))
    logs = folder.keep("logs", consolidate_audit(spark, tables_dir, session, run_ts), ["log"], EXACT_CSV)
    return logs.select(*schemas.AUDIT)


def check_student_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored record that breaks a rule between the tables."""
    t = StoredTables.load(spark, tables_dir)
    return consistency.check_student_records(t.registrations, t.students, t.courses, t.departments, t.enrolments, t.course_summary)


def run_summary(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None) -> DataFrame:
    return build_run(spark, tables_dir, session, run_ts).run_summary


def table_growth(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None) -> DataFrame:
    return build_run(spark, tables_dir, session, run_ts).table_growth()


def _import(spark: SparkSession, tables_dir: str, session: int, run_ts, store: str | None = None):
    from registrar.plans.registration_import import run_registration_import
    from registrar.plans.runs import run_id_for
    from registrar.session import work_root

    lines = read_table(spark, tables_dir, "registration_rows")
    source = tables_state(spark, tables_dir, "registration_rows", *StoredTables.NAMES)
    if store is None:
        tables = StoredTables.load(spark, tables_dir)
        store = f"{work_root(spark)}/registrar/registration_import/{run_id_for(tables_dir)}"
    else:
        tables = StoredTables.from_published(spark, store, tables_dir)
        source = f"{source}|{sorted((name, str(parts)) for name, parts in tables.parts.items())}"
    return run_registration_import(spark, lines, tables, store, session, run_ts, source=source)


def registration_import(
    spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None, store: str | None = None
) -> DataFrame:
    """Run the whole import for one session, publish its tables, and return its report.

    With ``store``, a shared folder, the import goes on from what earlier
    imports published there, so that their sessions stay; without it, it starts
    from the tables given.
    """
    return _import(spark, tables_dir, session, run_ts, store).run_summary


def apply_add_drop(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None) -> DataFrame:
    """The registrations after an add/drop sheet, written with a log of the lines that had no effect.

    Lines are read like those of a registration sheet, but create no student or
    course. Each sees what the lines before it did.
    """
    from registrar.plans.registration_import import latest_time
    from registrar.sources.scratch import written_once

    t = StoredTables.load(spark, tables_dir)
    lines = read_table(spark, tables_dir, "add_drop_rows").where(F.col("run_session") == session)
    action = F.lower(strip("action"))
    actions = lines.select("row_seq", action.alias("action")).where("action IN ('add', 'drop')").distinct()
    blank = [F.lit(None).cast("string").alias(c) for c in schemas.REGISTRATION_SHEET if c not in lines.columns]
    sheet = lines.select("*", F.lit(None).cast("timestamp_ntz").alias("exported_ts"), *blank)
    sheet = sheet.select(*schemas.REGISTRATION_LANDING, *schemas.REGISTRATION_SHEET)
    staged = staging.stage_lines(staging.registration_batch(sheet, session), t.faculties, t.departments, t.programmes, t.courses, session)
    known = students.one_per_matricno(t.students)
    candidates = regs.registration_candidates(staged, known, t.departments, t.courses, t.registrations, session)
    candidates = written_once(candidates.join(actions, "row_seq"), "add-drop-lines")
    ts = _ts(run_ts) if run_ts is not None else latest_time(lines, "landed_ts")
    adds, drops = regs.last_adds_and_drops(candidates)
    after, _ = regs.apply_add_drop(t.registrations, regs.register_courses(adds, session, ts), drops)
    outputs = {"registrations": after.select(*schemas.REGISTRATIONS), "add_drop_log": regs.add_drop_log(actions, candidates)}
    return _published(spark, tables_dir, "apply_add_drop", outputs, session, run_ts)["registrations"]


def registration_import_resume(
    spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None
) -> DataFrame:
    """Run or resume the import; returns the registrations table it finally publishes."""
    result = _import(spark, tables_dir, session, run_ts)
    regs_next = result.published["registrations"]
    return regs_next.select(*schemas.REGISTRATIONS).withColumn("session_id_fk", F.col("session_id_fk").cast("long"))


def _accounts(spark: SparkSession, tables_dir: str, rule: str, run_ts=None) -> DataFrame:
    from registrar.operators import enrolment
    from registrar.plans.registration_import import latest_time

    t = StoredTables.load(spark, tables_dir)
    ts = _ts(run_ts) if run_ts is not None else latest_time(t.accounts, "created_ts")
    return enrolment.provision_accounts(students.one_per_matricno(t.students), t.accounts, ts, rule)


def provision_accounts(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION, run_ts=None) -> DataFrame:
    """Accounts for students lacking one after the import's inserts and moves.

    Secret: UTME number, else upper-cased surname, else matric number.
    """
    return build_run(spark, tables_dir, session, run_ts).new_accounts


def provision_accounts_short_chain(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """New accounts under the two-step rule; those that fall back to the matric number are logged without the secret."""
    from registrar.operators.enrolment import SHORT_CHAIN, account_fallbacks

    accounts = _accounts(spark, tables_dir, SHORT_CHAIN, run_ts)
    _published(spark, tables_dir, "provision_accounts_short_chain", {"account_fallbacks": account_fallbacks(accounts)}, run_ts)
    return accounts


def provision_accounts_surname_only(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    from registrar.operators.enrolment import SURNAME_ONLY

    return _accounts(spark, tables_dir, SURNAME_ONLY, run_ts)
