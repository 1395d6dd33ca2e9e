"""Jobs of the registry office over a folder of stored tables: merging duplicates, exam slots, and data to give away.

Each publishes its tables in a store of its own; the same job over the same
tables writes once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar import schemas
from registrar.jobs.summary import CURRENT_SESSION
from registrar.operators import anonymity, duplicates, timetable
from registrar.plans.registration_import import latest_time
from registrar.plans.runs import RunFolder, job_store, run_id_for
from registrar.sources.scratch import delete_tables, sent_whole_if_small, tables_made
from registrar.sources.tables import read_table, tables_state


def _folder(spark: SparkSession, tables_dir: str, job: str, names: list[str], *parameters: object) -> RunFolder:
    return RunFolder(spark, job_store(spark, tables_dir, job), run_id_for(tables_state(spark, tables_dir, *names), *parameters))


def merge_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge units stored twice under different ids, and return the next registrations.

    Published with them: ``faculties``, ``departments``, ``programmes``,
    ``courses``, ``students`` and ``course_summary`` without merged ids, the log
    ``merged_ids``, and ``dropped_registrations`` with the stored key of each
    row whose student, course and session another row has.
    """
    kinds = dict(zip(duplicates.UNITS, ("faculties", "departments", "programmes", "courses")))
    names = [*kinds.values(), "students", "registrations", "course_summary"]
    folder = _folder(spark, tables_dir, "merge_duplicate_records", names)
    tables = {name: read_table(spark, tables_dir, name) for name in names}
    log = folder.keep("merged_ids", duplicates.merged_units(*[tables[name] for name in kinds.values()]))
    merged = sent_whole_if_small(log)
    ranked = folder.keep("ranked", duplicates.ranked_registrations(tables["registrations"], merged))
    units = {name: duplicates.without_merged(tables[name], merged, kind) for kind, name in kinds.items()}
    replaced = {
        name: duplicates.with_surviving_ids(units.get(name, tables[name]), merged, duplicates.UNIT_IDS[name]).drop("_moved")
        for name in ("departments", "programmes", "courses", "students")
    }
    summary = duplicates.summary_after_merge(tables["course_summary"], ranked, merged, latest_time(tables["registrations"], "date_registered"))
    dropped = ranked.where("_rank > 1").withColumnRenamed("_old_key", "stored_key").drop("_rank", "_moved")
    published = folder.publish({
        **units,
        **replaced,
        "registrations": ranked.where("_rank = 1").select(*schemas.REGISTRATIONS),
        "course_summary": summary,
        "merged_ids": log,
        "dropped_registrations": dropped,
    })
    return published["registrations"]


def exam_timetable(spark: SparkSession, tables_dir: str, session: int = CURRENT_SESSION) -> DataFrame:
    """Exam slots of a session's courses; ``course_clashes`` is published with them."""
    folder = _folder(spark, tables_dir, "exam_timetable", ["registrations"], session)
    sets = folder.keep("course_sets", timetable.course_sets(read_table(spark, tables_dir, "registrations"), session))
    clashes = folder.keep("clashes", timetable.course_clashes(sets))
    with tables_made() as made:
        slots = timetable.exam_slots(sets, clashes)
    published = folder.publish({"exam_timetable": slots, "course_clashes": clashes})
    delete_tables(spark, made)
    return published["exam_timetable"]


def anonymised_study_data(spark: SparkSession, tables_dir: str, least: int = anonymity.LEAST_ALIKE) -> DataFrame:
    """Publish students' grade averages so that each row has at least ``least`` alike; nothing links a row to a student."""
    folder = _folder(spark, tables_dir, "anonymised_study_data", ["registrations", "students", "departments"], least)
    profiles = anonymity.student_profiles(*[read_table(spark, tables_dir, name) for name in ("registrations", "students", "departments")])
    return folder.publish({"study_data": anonymity.anonymous_rows(anonymity.hide_rare_traits(profiles, least))})["study_data"]
