"""Merged duplicates, exam slots and anonymous grades: plain SQL, laws, and small cases worked out by hand."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from registrar.jobs import registry
from registrar.operators import anonymity, duplicates, timetable
from registrar.plans.runs import job_store, published_tables, read_parts
from registrar.sources.tables import read_table
from tests.compare import assert_same, duckdb_rows

SCALES = ["odd", "sf0.001", "sf0.01"]


def published(spark, tables_dir, job):
    return {name: read_parts(spark, parts) for name, parts in published_tables(spark, job_store(spark, tables_dir, job)).items()}


@pytest.mark.parametrize("scale", SCALES)
def test_merged_registrations_match_reference_sql(spark, data_root, scale):
    tables = ["faculties", "departments", "programmes", "courses", "registrations"]
    cols, rows = duckdb_rows(f"{data_root}/{scale}", duplicates.MERGE_DUPLICATE_RECORDS_SQL, tables)
    assert rows
    assert_same(registry.merge_duplicate_records(spark, f"{data_root}/{scale}"), cols, rows)


def test_no_table_keeps_a_merged_id_and_a_second_merge_changes_nothing(spark, sf01, tmp_path):
    registry.merge_duplicate_records(spark, sf01)
    after = published(spark, sf01, "merge_duplicate_records")
    merged = defaultdict(set)
    for row in after["merged_ids"].collect():
        merged[row["kind"]].add(row["merged_id"])
    assert merged.keys() == {"faculty", "department", "programme", "course"}
    for table, columns in duplicates.UNIT_IDS.items():
        for column, kind in columns.items():
            assert after[table].where(F.col(column).isin(merged[kind])).count() == 0
    for name, (kind, ident) in {"faculties": ("faculty", "id"), "courses": ("course", "_id")}.items():
        assert after[name].count() == read_table(spark, sf01, name).count() - len(merged[kind])
        assert after[name].where(F.col(ident).isin(merged[kind])).count() == 0
    lost = after["dropped_registrations"].count()
    assert after["registrations"].count() + lost == read_table(spark, sf01, "registrations").count()
    for name, table in after.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    registry.merge_duplicate_records(spark, str(tmp_path))
    again = published(spark, str(tmp_path), "merge_duplicate_records")
    for name in ("faculties", "departments", "programmes", "courses", "students", "registrations", "course_summary"):
        assert Counter(map(tuple, again[name].select(*after[name].columns).collect())) == Counter(map(tuple, after[name].collect())), name
    assert again["merged_ids"].count() == again["dropped_registrations"].count() == 0


def test_a_numeric_result_outlives_an_earlier_row(spark):
    units = [
        spark.createDataFrame([(1, "Arts"), (2, " arts "), (3, " "), (4, "")], "id long, faculty string"),
        spark.createDataFrame([(1, "Music"), (9, "MUSIC")], "id long, title string"),
        spark.createDataFrame([(1, None), (2, None)], "id long, description string"),
        spark.createDataFrame([(5, "ABC 1"), (6, "abc1"), (7, "ABC 2"), (8, None)], "_id long, code string"),
    ]
    merged = duplicates.merged_units(*units)
    assert {tuple(r) for r in merged.collect()} == {("faculty", 1, 2, "arts"), ("department", 1, 9, "music"), ("course", 5, 6, "abc1")}
    # Student 1 took course 5 twice under two ids; student 2 has no numeric result; student 3 no duplicate.
    rows = [(1, 5, "AB", "2024-01-01", "a"), (1, 6, "40", "2024-01-02", "b"), (2, 5, None, "2024-01-02", "c"), (2, 6, "4O", "2024-01-02", "d"), (3, 7, None, "2024-01-01", "e")]
    frame = spark.createDataFrame(rows, "student_id_fk long, course_id_fk long, result string, date_registered string, key string")
    types = dict(read_types())
    registrations = frame.select(*[F.col(c) if c in frame.columns else F.lit(1 if c == "course_dept_id_fk" else None).cast(t).alias(c) for c, t in types.items()])
    kept = duplicates.ranked_registrations(registrations, merged).where("_rank = 1").select("_old_key", "key", "course_id_fk", "course_dept_id_fk")
    assert {tuple(r) for r in kept.collect()} == {("b", "1:6:None", 6, 9), ("c", "2:6:None", 6, 9), ("e", "3:7:None", 7, 9)}


def read_types():
    from registrar.schemas import REGISTRATIONS

    text = {"course_code", "status", "date_registered", "ca", "exam", "result", "key"}
    return [(c, "string" if c in text else "bigint") for c in REGISTRATIONS]


def check_slots(rows, students):
    """Both laws of a timetable, and its counts, from each student's own set of courses."""
    clashes, taking = defaultdict(set), Counter()
    for (semester, _), courses in students.items():
        taking.update((semester, c) for c in courses)
        for a, b in combinations(sorted(courses), 2):
            clashes[semester, a].add((semester, b))
            clashes[semester, b].add((semester, a))
    slot = {(r["semester_id_fk"], r["course_id_fk"]): r["slot"] for r in rows}
    assert len(slot) == len(rows) and slot.keys() == taking.keys()
    for r in rows:
        course = (r["semester_id_fk"], r["course_id_fk"])
        near = {slot[other] for other in clashes[course]}
        assert r["slot"] not in near and set(range(1, r["slot"])) <= near
        assert (r["students"], r["clashes"]) == (taking[course], len(clashes[course]))
    return clashes


@pytest.mark.parametrize("scale", SCALES)
def test_no_student_has_two_exams_at_once(spark, data_root, scale):
    rows = registry.exam_timetable(spark, f"{data_root}/{scale}").collect()
    students = defaultdict(set)
    for r in read_table(spark, f"{data_root}/{scale}", "registrations").where("session_id_fk = 16").collect():
        students[r["semester_id_fk"], r["student_id_fk"]].add(r["course_id_fk"])
    clashes = check_slots(rows, students)
    pairs = published(spark, f"{data_root}/{scale}", "exam_timetable")["course_clashes"]
    assert pairs.count() == sum(map(len, clashes.values())) / 2


@pytest.mark.parametrize("at_once", [1, 4, 100])
def test_large_catalogues_get_slots_in_turn(spark, tmp_path, at_once):
    taken = {(1 + s % 2, s): {(s * k * k) % 11 for k in range(1, 2 + s % 5)} for s in range(40)} | {(1, 99): set(range(5))}
    rows = [(semester, s, c, 7) for (semester, s), courses in taken.items() for c in courses] * 2 + [(1, None, 3, 7), (1, 5, None, 7), (1, 5, 10, 8)]
    registrations = spark.createDataFrame(rows, "semester_id_fk int, student_id_fk long, course_id_fk long, session_id_fk long")
    sets = timetable.course_sets(registrations, 7).cache()
    check_slots(timetable.exam_slots(sets, timetable.course_clashes(sets), at_once).collect(), taken)


def test_a_session_without_registrations_has_no_exams(spark, sf001):
    assert registry.exam_timetable(spark, sf001, session=99).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_anonymous_grades_match_reference_sql(spark, data_root, scale):
    cols, rows = duckdb_rows(f"{data_root}/{scale}", anonymity.ANONYMISED_STUDY_DATA_SQL, ["registrations", "students", "departments"])
    found = registry.anonymised_study_data(spark, f"{data_root}/{scale}")
    assert_same(found.drop("study_id"), cols, rows)
    assert found.select("study_id").distinct().count() == found.count()
    assert all(n >= 5 for n in Counter((r["gender"], r["department"], r["level"]) for r in found.collect()).values())


def test_traits_are_hidden_step_by_step(spark):
    # Three in Music join two without a department; one at level 3 loses that too and, alone, goes.
    counts = [("Male", "Law", 1, 3.5, 5), ("Male", "Music", 1, 4.0, 3), ("Male", None, 1, 4.0, 2), ("Male", "Art", 3, 1.0, 1), (None, "Art", 1, 2.0, 4)]
    profiles = spark.createDataFrame(counts, "gender string, department string, level int, cgpa double, students long")
    kept = anonymity.hide_rare_traits(profiles)
    assert {tuple(r) for r in kept.collect()} == {("Male", "Law", 1, 3.5, 5), ("Male", None, 1, 4.0, 5)}
    assert Counter(tuple(r)[1:] for r in anonymity.anonymous_rows(kept).collect()) == {("Male", "Law", 1, 3.5): 5, ("Male", None, 1, 4.0): 5}


def test_many_alike_become_as_many_rows(spark):
    profiles = spark.createDataFrame([("Male", "Law", 1, 3.5, 250_001)], "gender string, department string, level int, cgpa double, students long")
    rows = anonymity.anonymous_rows(profiles)
    assert rows.count() == rows.select("study_id").distinct().count() == 250_001
