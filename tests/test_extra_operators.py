"""Opt-in operators on small made-up rows: strict validation, add/drop, null tokens, stamps."""

from pyspark.sql import functions as F

from registrar import schemas
from registrar.functions.codes import audit_stamp
from registrar.operators import registrations as regs
from registrar.sources.sheets import normalize_nulls
from tests.test_registration_import_traced import REG_DDL, TS


def test_strict_validation_adds_rules(spark, sf001):
    from registrar.jobs.registration import build_run

    run = build_run(spark, sf001)
    loose = regs.registration_candidates(run.staged, run.students_next, run.t.departments, run.courses_next, run.t.registrations, 16)
    strict = regs.registration_candidates(
        run.staged, run.students_next, run.t.departments, run.courses_next, run.t.registrations, 16, strict=True
    )
    loose_rejects = {r["row_seq"] for r in regs.validate_registrations(loose).collect()}
    strict_rejects = {r["row_seq"]: r["reason"] for r in regs.validate_registrations(strict).collect()}
    assert loose_rejects <= set(strict_rejects)
    assert set(strict_rejects.values()) <= {
        "missing_essential_data",
        "student_not_found",
        "course_owner_not_found",
        "course_department_unknown",
    }


def test_add_drop(spark):
    def reg(student, course, result=""):
        return (student, 1, course, 1, 1, "C", 3, 1, 1, "C", TS, 16, "", "", result, 0, 0, 0, f"{student}:{course}:16", 0)

    stored = spark.createDataFrame([reg(1, 1, "60"), reg(1, 2), reg(2, 1)], REG_DDL)
    adds = spark.createDataFrame([reg(1, 3), reg(2, 1, "99"), reg(1, 3)], REG_DDL)
    drops = spark.createDataFrame([("1:2:16",), ("9:9:16",), ("2:1:16",)], "key string")
    nxt, unmatched = regs.apply_add_drop(stored, adds, drops)
    got = {r["key"]: r["result"] for r in nxt.collect()}
    assert got == {"1:1:16": "60", "1:3:16": "", "2:1:16": "99"}
    assert [r["key"] for r in unmatched.collect()] == ["9:9:16"]
    assert nxt.columns == schemas.REGISTRATIONS


def test_normalize_nulls(spark):
    df = spark.createDataFrame([(" NA ", "x", 1), ("nan", "None", 2), ("ok", "", 3)], "a string, b string, n int")
    out = [tuple(r) for r in normalize_nulls(df).orderBy("n").collect()]
    assert out == [(None, "x", 1), (None, None, 2), ("ok", None, 3)]


def test_audit_stamp(spark):
    row = spark.range(1).select(*audit_stamp("update", F.lit("2027-01-08 09:00:00"))).first()
    assert row["last_mod_by"] == "111111" and str(row["last_mod_ts"]) == "2027-01-08 09:00:00"
