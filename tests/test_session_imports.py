"""All landed sessions imported in turn, on tables with two sessions."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from registrar.jobs import sessions
from registrar.plans import session_imports
from registrar.plans.registration_import import StoredTables
from registrar.plans.runs import published_tables, read_parts
from registrar.sources.tables import read_table

FILLED = {
    "students": ["is_new", "is_new_level", "is_afm", "programme_id_fk", "point_system", "gender_id", "mode_id"],
    "accounts": ["is_new", "username", "created_ts"],
    "registrations": ["course_units", "key", "date_registered"],
}


@pytest.fixture(scope="module")
def imported(spark, sf001, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("store"))
    return store, sessions.import_all_sessions(spark, sf001, store).cache()


def test_no_registration_is_lost_or_doubled(spark, sf001, imported):
    store, registered = imported
    keys = registered.select("key")
    assert keys.count() == keys.distinct().count()
    assert read_table(spark, sf001, "registrations").select("key").subtract(keys).count() == 0
    for session in (15, 16):
        assert registered.where(F.col("session_id_fk") == session).count() > read_table(spark, sf001, "registrations").where(F.col("session_id_fk") == session).count()
    final = read_parts(spark, published_tables(spark, store)["registrations"])
    assert final.count() == keys.count()


def test_students_have_their_numbers(spark, imported):
    store, registered = imported
    students = {r["_id"]: r["matricno"] for r in read_parts(spark, published_tables(spark, store)["students"]).collect()}
    assert all(students.get(r["student_id_fk"]) == r["matricno"] for r in registered.collect())


def test_new_rows_have_no_missing_flags_or_units(spark, imported):
    published = published_tables(spark, imported[0])
    for table, columns in FILLED.items():
        missing = F.exists(F.array(*[F.col(c).isNull() for c in columns]), lambda x: x)
        assert read_parts(spark, published[table]).where(missing).count() == 0


def test_a_stopped_chain_goes_on(spark, sf001, imported, tmp_path, monkeypatch):
    sheets = [read_table(spark, sf001, name) for name in ("admission_rows", "registration_rows")]
    run = session_imports.run_registration_import

    def stopped(*args, **more):
        if args[4] == 16:
            raise RuntimeError("the cluster went away")
        return run(*args, **more)

    monkeypatch.setattr(session_imports, "run_registration_import", stopped)
    with pytest.raises(RuntimeError, match="went away"):
        session_imports.import_sessions(spark, *sheets, StoredTables.load(spark, sf001), str(tmp_path))
    monkeypatch.setattr(session_imports, "run_registration_import", run)
    tables = session_imports.import_sessions(spark, *sheets, StoredTables.load(spark, sf001), str(tmp_path))
    assert len(list((tmp_path / "runs").iterdir())) == 4
    again = sorted(map(tuple, tables.registrations.select("key", "course_units", "student_dept_id_fk").collect()))
    assert again == sorted(map(tuple, imported[1].select("key", "course_units", "student_dept_id_fk").collect()))


def test_a_session_of_one_sheet_takes_its_time(spark):
    rows = spark.createDataFrame([(3, "2027-01-01"), (1, "2027-01-02"), (None, "2027-01-03")], "run_session int, landed_ts string")
    other = spark.createDataFrame([(3, "2027-02-01"), (3, "2027-02-02")], "run_session int, landed_ts string")
    assert session_imports.sessions_to_import(rows, other) == [(1, "2027-01-02", "2027-01-02"), (3, "2027-01-01", "2027-02-02")]
