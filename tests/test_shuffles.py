"""What the registration import moves between machines: rows of a batch, without their sheet text."""

from pyspark.sql import functions as F

from registrar.jobs import registration
from registrar.jobs.registration import build_run
from registrar.operators import registrations as regs
from registrar.operators.ordering import drop_copies
from registrar.operators.staging import registration_batch
from registrar.plans.registration_import import RegistrationRun, StoredTables
from registrar.plans.runs import ScratchFolder
from registrar.session import work_root


def _plan(df, capsys):
    """The plan as with tables too large to broadcast."""
    conf = df.sparkSession.conf
    threshold = conf.get("spark.sql.autoBroadcastJoinThreshold")
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    finally:
        conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_candidates_are_not_shuffled_to_find_their_own_row(spark, sf001, capsys):
    run = build_run(spark, sf001)
    tables = (run.staged, run.students_next, run.t.departments, run.courses_next, run.t.registrations)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        candidates = regs.registration_candidates(*tables, 16)
        new = regs.register_courses(candidates, 16, F.lit("2024-01-01"))
        capsys.readouterr()
        new.explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(key#" in plan
    assert "hashpartitioning(row_seq#" not in plan and ", row_seq#" not in "".join(x for x in plan.splitlines() if "hashpartitioning" in x)
    assert not {"full_name", "surname", "course_title", "student_department", "source_file"} & set(candidates.columns)


def test_neighbouring_lines_stay_together_when_copies_are_dropped(spark):
    once = spark.range(8 * 1024).select(F.col("id").alias("row_seq"), F.concat(F.lit("N"), F.col("id")).alias("student_number"))
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kept = drop_copies(once.unionByName(once)).select("row_seq", F.spark_partition_id().alias("part"))
        blocks = kept.groupBy(F.shiftright("row_seq", 10).alias("block")).agg(F.count("*").alias("n"), F.count_distinct("part").alias("parts"))
        assert sorted((r["block"], r["n"], r["parts"]) for r in blocks.collect()) == [(b, 1024, 1) for b in range(8)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)


def test_students_bring_their_stored_keys_to_the_course_rows(spark, capsys):
    staged = spark.createDataFrame(
        [(n, matric, course, "CSC 101", 1, 1, "C", 16, None, "3") for n, matric, course in [(1, "N1", 7), (2, "N1", 8), (3, "N2", 7), (4, "N9", 7), (5, "N3", 7)]],
        "row_seq long, matric_no string, course_id long, course_code string, level_id int, semester_id int, course_status string, "
        "result_session_id int, course_department string, course_unit string",
    )
    students = spark.createDataFrame([("N1", 1, 5), ("N2", 11, 5), ("N3", 3, 5)], "matricno string, _id long, department_id_fk long")
    departments = spark.createDataFrame([(5, "Physics", 2)], "id long, title string, faculty_id_fk long")
    courses = spark.createDataFrame([(7, "CSC 101", 3, 5)], "_id long, code string, unit int, dept_id_fk long")
    stored = spark.createDataFrame([("1:7:16",), ("1:7:16",), ("1:8:15",), ("11:8:16",), ("None:7:16",), ("3:7:16",)], "key string")
    candidates = regs.registration_candidates(staged, students, departments, courses, stored, 16)
    got = {r["row_seq"]: (r["key"], r["_stored"]) for r in candidates.collect()}
    assert got == {1: ("1:7:16", True), 2: ("1:8:16", False), 3: ("11:7:16", False), 4: (None, False), 5: ("3:7:16", True)}
    assert "hashpartitioning(key#" not in _plan(candidates, capsys)


def test_dropped_rows_are_found_without_a_join(spark, capsys):
    candidates = spark.createDataFrame(
        [(1, "a", None, False), (2, "a", None, False), (3, "b", None, True), (4, "a", "missing_essential_data", False), (5, "a", None, False), (6, None, "student_not_found", False)],
        "row_seq long, key string, reason string, _stored boolean",
    )
    dropped = regs.silent_duplicate_registrations(candidates)
    assert sorted(map(tuple, dropped.collect())) == [(2, "a", "batch"), (3, "b", "stored"), (5, "a", "batch")]
    assert "Join" not in _plan(dropped, capsys)


def test_landing_times_stay_behind_when_copies_are_dropped(spark):
    lines = spark.createDataFrame(
        [(1, "f", 16, "2027-01-01", "2027-01-02", "N1"), (1, "f", 16, "2027-01-01", "2027-01-03", "N1"), (2, "f", 15, None, None, "N1")],
        "row_seq long, source_file string, run_session int, exported_ts string, landed_ts string, student_number string",
    )
    batch = registration_batch(lines, 16)
    assert [tuple(r) for r in batch.select("row_seq", "student_number").collect()] == [(1, "N1")]
    assert not {"run_session", "exported_ts", "landed_ts"} & set(batch.columns)


def test_stored_students_are_reduced_once_for_all_steps(spark, sf001):
    kept = []
    run = RegistrationRun(spark.range(0), StoredTables.load(spark, sf001), keep=lambda name, df: kept.append(name) or df)
    assert run.students_stored is run.students_stored
    assert kept == ["students_stored"]


def test_logs_take_no_course_values_to_the_students(spark, sf001, monkeypatch, capsys):
    written = {}

    def write(spark):
        keep = ScratchFolder(spark, f"{work_root(spark)}/registrar").keep
        return lambda step, df: written.update({step: df}) or keep(step, df)

    monkeypatch.setattr(registration, "_scratch", write)
    registration.consolidate_audit(spark, sf001)
    assert "candidates" not in written
    plan = _plan(written["skipped_registrations"], capsys)
    assert "AS reason" in plan and "AS course_units" not in plan and "semester_id" in plan
    assert written["skipped_registrations"].columns == ["row_seq", "matricno", "reason"]
