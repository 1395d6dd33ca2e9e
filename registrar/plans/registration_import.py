"""The registration import of one session as a chain of DataFrame steps.

Steps, each seeing the tables as left by the ones before it:

1. discover new course codes and grow the catalogue;
2. stage the batch (clean values, resolve ids, completeness remark);
3. insert unseen students from their first resolved row;
4. detect department moves and apply them to the master;
5. enrol batch students in the session;
6. create accounts for students lacking one;
7. carry moves into the session's stored registrations;
8. register new (student, course, session) facts;
9. merge fresh counts into the course summary and drop emptied groups;
10. gather every log into one audit table and count what the run did.

``RegistrationRun`` builds every step lazily. A ``keep`` hook receives each
step's DataFrame by name; the resumable runner uses it to write the step to
the run's folder and read it back, which both cuts the lineage and lets a
restarted run skip finished steps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar import schemas
from registrar.operators import audit, enrolment, registrations, staging, students, summary
from registrar.sources.tables import read_table

Keep = Callable[[str, DataFrame], DataFrame]


def _as_is(name: str, df: DataFrame) -> DataFrame:
    return df


@dataclass
class StoredTables:
    """The stored state a registration import starts from."""

    faculties: DataFrame
    departments: DataFrame
    programmes: DataFrame
    courses: DataFrame
    students: DataFrame
    enrolments: DataFrame
    accounts: DataFrame
    registrations: DataFrame
    course_summary: DataFrame
    staging: DataFrame | None = None
    # Where each table lives, for publishing only what a run changes.
    parts: dict | None = None

    NAMES = (
        "faculties",
        "departments",
        "programmes",
        "courses",
        "students",
        "enrolments",
        "accounts",
        "registrations",
        "course_summary",
    )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> StoredTables:
        from registrar.plans.runs import TablePart
        from registrar.sources.tables import table_path

        tables = cls(*(read_table(spark, root, n) for n in cls.NAMES))
        tables.parts = {n: [TablePart(table_path(root, n))] for n in cls.NAMES}
        return tables

    @classmethod
    def from_published(cls, spark: SparkSession, store: str, reference_dir: str) -> StoredTables:
        """The state a previous import published under ``store``; dimensions from ``reference_dir``."""
        from registrar.plans.runs import published_tables

        return cls.load(spark, reference_dir).followed_by(spark, published_tables(spark, store))

    def followed_by(self, spark: SparkSession, published: dict) -> StoredTables:
        """The state after an import that published these parts; tables it did not publish stay."""
        from registrar.plans.runs import read_parts

        changed = {name: parts for name, parts in published.items() if name in self.NAMES or name == "staging"}
        tables = {name: read_parts(spark, parts) for name, parts in changed.items()}
        return replace(self, **tables, parts={**(self.parts or {}), **changed})


def latest_time(df: DataFrame, column: str) -> Column:
    """The latest value of a timestamp column, as a scalar subquery."""
    return df.select(F.max(column).cast("timestamp_ntz")).scalar()


class RegistrationRun:
    """Every step of one session's registration import, built on demand."""

    def __init__(
        self,
        lines: DataFrame,
        tables: StoredTables,
        session: int = 16,
        run_ts: Column | None = None,
        keep: Keep = _as_is,
    ) -> None:
        self.lines = lines
        self.t = tables
        self.session = session
        self.keep = keep
        self._run_ts = run_ts

    @cached_property
    def session_lines(self) -> DataFrame:
        """The session's landed lines before re-deliveries are removed."""
        return self.lines.where(F.col("run_session") == self.session)

    @cached_property
    def run_ts(self) -> Column:
        """The run time; by default the moment the batch's last line landed."""
        if self._run_ts is not None:
            return self._run_ts
        return latest_time(self.session_lines, "landed_ts")

    @cached_property
    def batch(self) -> DataFrame:
        return staging.registration_batch(self.lines, self.session)

    # 1. catalogue
    @cached_property
    def new_courses(self) -> DataFrame:
        df = staging.discover_courses(self.batch, self.t.departments, self.t.courses, self.run_ts)
        return self.keep("new_courses", df)

    @cached_property
    def courses_next(self) -> DataFrame:
        return self.t.courses.select(*schemas.COURSES).unionByName(self.new_courses.select(*schemas.COURSES))

    # 2. staging
    @cached_property
    def staged(self) -> DataFrame:
        df = staging.stage_lines(
            self.batch, self.t.faculties, self.t.departments, self.t.programmes, self.courses_next, self.session
        )
        return self.keep("staged", df)

    @cached_property
    def staging_rows(self) -> DataFrame:
        return staging.staging_rows(self.staged)

    @cached_property
    def skipped_lines(self) -> DataFrame:
        return self.batch.where(~staging.has_student_number())

    @cached_property
    def skipped_students(self) -> DataFrame:
        return staging.quarantine_unresolved(self.staged)

    @cached_property
    def unknown_courses(self) -> DataFrame:
        return staging.unknown_courses(self.staged)

    # 3-4. students
    @cached_property
    def students_stored(self) -> DataFrame:
        return self.keep("students_stored", students.one_per_matricno(self.t.students))

    @cached_property
    def inserted_students(self) -> DataFrame:
        df = students.insert_students(self.staged, self.students_stored, self.session)
        return self.keep("inserted_students", df)

    @cached_property
    def events(self) -> DataFrame:
        df = students.detect_department_changes(self.staged, self.students_stored, self.t.departments)
        return self.keep("events", df)

    def moved_students(self, policy: str) -> DataFrame:
        return students.apply_department_changes(
            self.students_stored, self.inserted_students, self.events, self.session, policy
        )

    @cached_property
    def students_next(self) -> DataFrame:
        return self.keep("students", self.moved_students(students.KEEP_HISTORY))

    # 5. enrolments
    @cached_property
    def new_enrolments(self) -> DataFrame:
        df = enrolment.enrol_students(self.staged, self.students_next, self.t.enrolments, self.session, self.run_ts)
        return self.keep("new_enrolments", df)

    @cached_property
    def skipped_enrolments(self) -> DataFrame:
        df = enrolment.skipped_enrolments(self.staged, self.students_next, self.t.enrolments, self.session)
        return self.keep("skipped_enrolments", df)

    # 6. accounts
    @cached_property
    def new_accounts(self) -> DataFrame:
        # Not kept: the frame carries initial secrets, which are never written
        # anywhere but the consumer's hashing step; it is cheap to recompute.
        return enrolment.provision_accounts(self.students_next, self.t.accounts, self.run_ts)

    # 7-8. registrations
    @cached_property
    def registrations_cascaded(self) -> DataFrame:
        """The session's stored registrations under their students' new departments."""
        stored = self.t.registrations.where(F.col("session_id_fk") == self.session)
        df = registrations.cascade_department_to_registrations(stored, self.students_next, self.events, self.session)
        return self.keep("registrations_cascaded", df)

    @cached_property
    def candidates(self) -> DataFrame:
        df = registrations.registration_candidates(
            self.staged, self.students_next, self.t.departments, self.courses_next, self.t.registrations, self.session
        )
        return self.keep("candidates", df)

    @cached_property
    def new_registrations(self) -> DataFrame:
        return self.keep("new_registrations", registrations.register_courses(self.candidates, self.session, self.run_ts))

    @cached_property
    def skipped_registrations(self) -> DataFrame:
        return self.keep("skipped_registrations", registrations.validate_registrations(self.candidates))

    @cached_property
    def dropped_registrations(self) -> DataFrame:
        return registrations.silent_duplicate_registrations(self.candidates)

    @cached_property
    def registrations_next(self) -> DataFrame:
        others = self.t.registrations.where(~F.col("session_id_fk").eqNullSafe(F.lit(self.session)))
        current = self.registrations_cascaded.select(*schemas.REGISTRATIONS)
        new = self.new_registrations.select(*schemas.REGISTRATIONS)
        return others.select(*schemas.REGISTRATIONS).unionByName(current).unionByName(new)

    # 9. course summary
    @cached_property
    def summary_written(self) -> DataFrame:
        groups = summary.enrolment_counts(self.registrations_next)
        df = summary.merge_summary(self.t.course_summary, groups, self.run_ts)
        return self.keep("summary_written", df)

    @cached_property
    def summary_after_upsert(self) -> DataFrame:
        return summary.next_summary(self.t.course_summary, self.summary_written)

    @cached_property
    def summary_deleted(self) -> DataFrame:
        df = summary.emptied_summary_rows(self.summary_after_upsert, self.registrations_next, self.events, self.session)
        return self.keep("summary_deleted", df)

    @cached_property
    def summary_next(self) -> DataFrame:
        return self.summary_after_upsert.join(self.summary_deleted.select("key"), "key", "left_anti").select(
            *schemas.COURSE_SUMMARY
        )

    # 10. logs and reports
    @cached_property
    def audit(self) -> DataFrame:
        df = audit.consolidate_audit(
            self.new_courses,
            self.events,
            self.skipped_students,
            self.skipped_enrolments,
            self.new_accounts,
            self.skipped_registrations,
            self.unknown_courses,
        )
        return self.keep("audit", df)

    @cached_property
    def run_summary(self) -> DataFrame:
        tagged = [
            ("courses", "inserted", self.new_courses),
            ("staging", "inserted", self.staged),
            ("staging", "skipped", self.skipped_lines),
            ("students", "inserted", self.inserted_students),
            ("students", "updated", self.events.select("matricno").distinct()),
            ("students", "skipped", self.skipped_students),
            ("department_changes", "logged", self.events),
            ("enrolments", "inserted", self.new_enrolments),
            ("enrolments", "skipped", self.skipped_enrolments),
            ("accounts", "inserted", self.new_accounts),
            ("accounts", "logged", self.new_accounts.where(F.col("secret_source") != "utme_no")),
            ("registrations", "updated", self.registrations_cascaded.where(F.col("_moved"))),
            ("registrations", "inserted", self.new_registrations),
            ("registrations", "skipped", self.skipped_registrations),
            ("registrations", "dropped", self.dropped_registrations),
            ("unknown_courses", "logged", self.unknown_courses),
            ("course_summary", "inserted", self.summary_written.where(F.col("action") == summary.INSERTED)),
            ("course_summary", "updated", self.summary_written.where(F.col("action") == summary.UPDATED)),
            ("course_summary", "deleted", self.summary_deleted),
        ]
        spark = self.lines.sparkSession
        return audit.count_rows(spark, tagged, audit.RUN_SUMMARY_ROWS)

    def next_tables(self) -> dict[str, DataFrame]:
        """Every target table as this run leaves it."""
        staging_before = self.t.staging
        staged = self.staging_rows
        return {
            "courses": self.courses_next,
            "staging": staged if staging_before is None else staging_before.select(*schemas.STAGING).unionByName(staged),
            "students": self.students_next,
            "enrolments": self.t.enrolments.select(*schemas.ENROLMENTS).unionByName(
                self.new_enrolments.select(*schemas.ENROLMENTS)
            ),
            "accounts": self.t.accounts.select(*schemas.ACCOUNTS).unionByName(
                enrolment.account_rows(self.new_accounts)
            ),
            "registrations": self.registrations_next,
            "course_summary": self.summary_next,
        }

    def table_growth(self) -> DataFrame:
        before = {
            "courses": self.t.courses,
            "staging": self.t.staging,
            "students": self.t.students,
            "enrolments": self.t.enrolments,
            "accounts": self.t.accounts,
            "registrations": self.t.registrations,
            "course_summary": self.t.course_summary,
        }
        return audit.table_growth(self.lines.sparkSession, before, self.next_tables())


# Published layout: fact tables and logs are partitioned so that one session
# (or one log) can be read or replaced without touching the rest.
PUBLISHED_PARTITIONS = {
    "staging": ["result_session_id"],
    "enrolments": ["session_id_fk"],
    "registrations": ["session_id_fk"],
    "course_summary": ["session_id_fk"],
    "audit": ["log"],
}

# Tables a session's import changes in that session only: a run writes that
# session's partition and keeps the other sessions where they are.
SESSION_TABLES = {"registrations": "session_id_fk", "enrolments": "session_id_fk", "staging": "result_session_id"}


@dataclass
class ImportResult:
    run: RegistrationRun
    run_summary: DataFrame
    published: dict[str, DataFrame]
    parts: dict


def run_registration_import(
    spark: SparkSession,
    lines: DataFrame,
    tables: StoredTables,
    root: str,
    session: int = 16,
    run_ts: str | None = None,
    source: str = "",
    stop_after: str | None = None,
) -> ImportResult:
    """Run (or resume) one session's import and publish all its tables together.

    ``root`` is a folder shared by the cluster; ``source`` names the inputs so
    that runs over different inputs never share a run folder. A restart with
    the same inputs, session and run time continues from the last finished
    step; ``stop_after`` stops a run on purpose after the named step.
    """
    from registrar.plans.runs import RunFolder, run_id_for

    if run_ts is None:
        # One scalar: the moment the batch's last line landed.
        latest = lines.where(F.col("run_session") == session).agg(F.max("landed_ts")).first()[0]
        run_ts = str(latest)
    folder = RunFolder(spark, root, run_id_for("registration_import", source, session, run_ts), stop_after)
    run = RegistrationRun(lines, tables, session, F.lit(run_ts).cast("timestamp_ntz"), keep=folder.keep)
    report = folder.keep("run_summary", run.run_summary)
    outputs = {**run.next_tables(), "audit": run.audit, "run_summary": report}
    layered = {}
    for name, column in SESSION_TABLES.items():
        base = (tables.parts or {}).get(name)
        if base:
            layered[name] = (base, column, [session])
    published = folder.publish(outputs, PUBLISHED_PARTITIONS, layered)
    return ImportResult(run, report, published, folder.parts)
