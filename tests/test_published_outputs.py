"""What single-step jobs write is found again, complete, and once however often they run."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from registrar.jobs import registration, summary
from registrar.plans.runs import job_store, published_tables, read_parts
from registrar.sources.tables import EXACT_CSV, read_table


def published(spark, tables_dir, job, table):
    return read_parts(spark, published_tables(spark, job_store(spark, tables_dir, job))[table])


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [(registration.backfill_students, "students", "matricno"), (summary.insert_only_course_summary, "course_summary", "key")],
)
def test_rows_are_added_once(spark, sf001, job, table, key):
    new = job(spark, sf001)
    again = job(spark, sf001)
    assert sorted(map(str, new.collect())) == sorted(map(str, again.collect()))
    after = [r[key] for r in published(spark, sf001, job.__name__, table).collect()]
    stored = [r[key] for r in read_table(spark, sf001, table).collect()]
    assert new.count() > 0
    assert Counter(after) == Counter(stored) + Counter(r[key] for r in new.collect())


def test_backfilled_students_have_every_flag(spark, sf001):
    rows = registration.backfill_students(spark, sf001).select("is_new", "is_new_level", "is_afm", "point_system", "programme_id_fk", "utme_no").distinct()
    assert [tuple(r) for r in rows.collect()] == [(0, 0, 0, 0, 44, None)]


def test_staging_holds_the_last_session_only(spark, sf001):
    for session in (15, 16):
        rows = registration.replace_staging(spark, sf001, session)
        staged = registration.stage_registrations(spark, sf001, session)
        assert sorted(map(str, rows.collect())) == sorted(map(str, staged.collect()))
        assert published(spark, sf001, "replace_staging", "staging").select("row_seq").exceptAll(staged.select("row_seq")).count() == 0


def test_moves_differ_by_their_rule_only(spark, sf001):
    moves = {r["matricno"]: r for r in registration.detect_department_changes(spark, sf001).orderBy("row_seq").collect()}
    stored = {r["matricno"]: r for r in read_table(spark, sf001, "students").collect()}
    for job, history in ((registration.move_department_keep_session, True), (registration.move_department_without_history, False)):
        rows = {r["matricno"]: r for r in job(spark, sf001).collect()}
        assert published(spark, sf001, job.__name__, "students").count() == len(rows)
        for number in moves.keys() & stored.keys():
            before, after, move = stored[number].asDict(), rows[number].asDict(), moves[number]
            before["department_id_fk"] = move["new_dept_id"]
            if history:
                before |= {"previous_dept": move["previous_dept_id"], "prev_session_admitted_id_fk_ch": before["session_admitted_id_fk"]}
            assert after == before
        assert all(rows[number] == row for number, row in stored.items() if number not in moves)


def test_fallback_accounts_are_logged_without_their_secret(spark, sf001):
    accounts = registration.provision_accounts_short_chain(spark, sf001).where("secret_source = 'matricno'")
    log = published(spark, sf001, "provision_accounts_short_chain", "account_fallbacks")
    assert log.columns == ["username", "secret_source"]
    assert sorted(r[0] for r in log.collect()) == sorted(r["username"] for r in accounts.collect())


def test_logs_leave_as_they_were_written(spark, sf001):
    exported = registration.export_import_logs(spark, sf001)
    assert Counter(map(tuple, exported.collect())) == Counter(map(tuple, registration.consolidate_audit(spark, sf001).collect()))
    assert registration.export_import_logs(spark, sf001).count() == exported.count()


def test_text_survives_csv(spark, tmp_path):
    texts = [None, "", " ", 'a "b", c', "back\\slash \\", "two\nlines\r\nhere ", "é ", '"', ",", "\t"]
    rows = spark.createDataFrame([(i, text, text) for i, text in enumerate(texts)], "i long, a string, b string")
    rows.write.format("csv").options(**EXACT_CSV).save(f"{tmp_path}/out")
    back = spark.read.schema(rows.schema).format("csv").options(**EXACT_CSV).load(f"{tmp_path}/out").orderBy("i")
    assert [tuple(r) for r in back.collect()] == [(i, text, text) for i, text in enumerate(texts)]


def test_add_drop_log_stays_with_its_registrations(spark, sf001):
    after = registration.apply_add_drop(spark, sf001)
    assert published(spark, sf001, "apply_add_drop", "registrations").count() == after.count()
    assert published(spark, sf001, "apply_add_drop", "add_drop_log").where(F.col("reason").isNull()).count() == 0
