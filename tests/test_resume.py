"""A registration import stopped after any step and restarted publishes what one run publishes."""

import pytest

from registrar.plans.registration_import import StoredTables, run_registration_import
from registrar.plans.runs import StopRun, published_tables
from registrar.sources.tables import read_table

T = "2027-01-08 09:00:00"


def _snapshot(tables):
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in tables.items()}


def test_restart_after_each_step(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "registration_rows")
    stored = StoredTables.load(spark, sf001)
    once = run_registration_import(spark, lines, stored, str(tmp_path / "once"), 16, T, source=sf001)
    expected = _snapshot(once.published)

    root = str(tmp_path / "stopped")
    stops = ["new_courses", "staged", "students", "candidates", "summary_written", "publish_students"]
    for step in stops:
        with pytest.raises(StopRun):
            run_registration_import(spark, lines, stored, root, 16, T, source=sf001, stop_after=step)
        assert published_tables(spark, root) == {}
    final = run_registration_import(spark, lines, stored, root, 16, T, source=sf001)
    assert _snapshot(final.published) == expected
    assert set(published_tables(spark, root)) == set(expected)


def test_registrations_one_row_per_key(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "registration_rows")
    result = run_registration_import(spark, lines, StoredTables.load(spark, sf001), str(tmp_path), 16, T, source=sf001)
    regs = result.published["registrations"]
    assert regs.count() == regs.select("key").distinct().count()


def test_only_the_session_partition_is_written(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from registrar import schemas
    from registrar.plans.registration_import import RegistrationRun

    lines = read_table(spark, sf001, "registration_rows")
    stored = StoredTables.load(spark, sf001)
    root = str(tmp_path / "store")
    result = run_registration_import(spark, lines, stored, root, 16, T, source=sf001)
    parts = published_tables(spark, root)["registrations"]
    assert len(parts) == 2
    written = spark.read.parquet(parts[1].path)
    assert written.where(F.col("session_id_fk") != 16).count() == 0
    expected = RegistrationRun(lines, stored, 16, F.lit(T).cast("timestamp_ntz")).registrations_next
    cols = schemas.REGISTRATIONS
    got = result.published["registrations"].select(*cols)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.select(*cols).collect()), key=str)

    # A second import (another session) starts from what the first published.
    chained = StoredTables.from_published(spark, root, sf001)
    second = run_registration_import(spark, lines, chained, root, 15, T, source=f"{sf001}#2")
    regs = second.published["registrations"]
    assert regs.where(F.col("session_id_fk") == 16).count() == got.where(F.col("session_id_fk") == 16).count()
    assert regs.count() == regs.select("key").distinct().count()
    assert len(published_tables(spark, root)["registrations"]) == 3
