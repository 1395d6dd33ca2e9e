"""Jobs follow changes of their tables, and imports keep the sessions imported before."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from registrar.jobs import registration, study, summary
from registrar.plans.runs import published_tables, read_parts
from registrar.sources.tables import read_table


@pytest.fixture()
def tables(data_root, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for table in os.listdir(f"{data_root}/sf0.001"):
        shutil.copyfile(f"{data_root}/sf0.001/{table}", folder / table)
    return str(folder)


def replace(spark, tables, name, change):
    changed = change(read_table(spark, tables, name).toPandas())
    changed.to_parquet(f"{tables}/{name}.parquet", coerce_timestamps="us")
    spark.catalog.refreshByPath(f"{tables}/{name}.parquet")


def test_saved_model_follows_the_scores(spark, tables):
    study.predict_cgpa_scores(spark, tables).count()
    replace(spark, tables, "performance", lambda rows: rows[::2])
    left = study.predict_cgpa_scores(spark, tables).agg(F.sum("residual")).first()[0]
    assert left == pytest.approx(0, abs=1e-6)


def test_summary_follows_the_registrations(spark, tables):
    def counts():
        return summary.summary_refresh(spark, tables).where("session_id_fk = 16").agg(F.sum("no_of_results")).first()[0]

    before = counts()
    replace(spark, tables, "registrations", lambda rows: rows.assign(result="50"))
    assert counts() > before


def test_next_import_keeps_the_sessions_before(spark, tables, tmp_path):
    def registered():
        rows = read_parts(spark, published_tables(spark, store)["registrations"])
        return rows.where("session_id_fk = 16").count()

    store = f"{tmp_path}/store"
    registration.registration_import(spark, tables, 16, store=store).count()
    first = registered()
    registration.registration_import(spark, tables, 15, store=store).count()
    assert registered() == first > read_table(spark, tables, "registrations").where("session_id_fk = 16").count()


def test_add_drop_lines_see_earlier_ones(spark, tables):
    """No more keys go than have a drop as their last line, and only keys of the session change."""
    after = {r["key"]: r["result"] for r in registration.apply_add_drop(spark, tables).collect()}
    stored = {r["key"]: r["result"] for r in read_table(spark, tables, "registrations").collect()}
    ids = {r["matricno"]: r["_id"] for r in read_table(spark, tables, "students").collect()}
    lines = read_table(spark, tables, "add_drop_rows").where("run_session = 16").orderBy("row_seq").collect()
    codes = {"".join((r["code"] or "").split()).upper() for r in read_table(spark, tables, "courses").collect()}
    assert len(after) == registration.apply_add_drop(spark, tables).count()
    last = {}
    for line in lines:
        student, code = ids.get((line["student_number"] or "").strip()), "".join((line["course_code"] or "").split()).upper()
        if student and code in codes and (line["action"] or "").strip().lower() in ("add", "drop"):
            last[student, code] = line["action"].strip().lower()
    final_drops = sum(action == "drop" for action in last.values())
    gone = stored.keys() - after.keys()
    assert 0 < len(gone) <= final_drops
    assert all(key.endswith(":16") for key in gone | (after.keys() - stored.keys()))
