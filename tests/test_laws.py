"""Laws the jobs must satisfy on the real tables, at two scales and on the odd rows."""

import pytest
from pyspark.sql import functions as F

from registrar.jobs import landing, registration, study, summary

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_every_course_row_inserted_rejected_or_dropped_once(spark, tables_dir):
    run = registration.build_run(spark, tables_dir)
    course_rows = {r["row_seq"] for r in run.staged.where(F.col("course_id").isNotNull()).select("row_seq").collect()}
    inserted = [r["row_seq"] for r in run.candidates.join(run.new_registrations.select("key"), "key").where(
        F.col("reason").isNull() & ~F.col("_stored")
    ).groupBy("key").agg(F.min("row_seq").alias("row_seq")).collect()]
    rejected = [r["row_seq"] for r in run.skipped_registrations.collect()]
    dropped = [r["row_seq"] for r in run.dropped_registrations.collect()]
    everything = inserted + rejected + dropped
    assert len(everything) == len(set(everything))
    assert set(everything) == course_rows
    keys = [r["key"] for r in run.new_registrations.collect()]
    assert len(keys) == len(set(keys))


def test_results_never_exceed_students(spark, tables_dir):
    exact = summary.course_enrolment_summary(spark, tables_dir)
    assert exact.where(F.col("no_of_results") > F.col("no_of_students")).count() == 0
    recorded = summary.recorded_result_summary(spark, tables_dir)
    keys = ["course_id_fk", "course_dept_id_fk", "student_dept_id_fk", "session_id_fk", "semester_id_fk"]
    joined = exact.alias("e").join(recorded.alias("r"), [F.col(f"e.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys])
    assert joined.count() == exact.count()
    assert joined.where(F.col("r.no_of_results") < F.col("e.no_of_results")).count() == 0


def test_approx_summary_within_bounds(spark, tables_dir):
    keys = ["course_id_fk", "course_dept_id_fk", "student_dept_id_fk", "session_id_fk", "semester_id_fk"]
    exact = summary.course_enrolment_summary(spark, tables_dir).alias("e")
    approx = summary.approx_course_enrolment_summary(spark, tables_dir).alias("a")
    joined = exact.join(approx, [F.col(f"e.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys], "full")
    assert joined.count() == exact.count() == approx.count()
    for c in ("no_of_students", "no_of_results"):
        off = F.abs(F.col(f"a.{c}") - F.col(f"e.{c}")) > 0.05 * F.col(f"e.{c}") + 1
        assert joined.where(off).count() == 0
    assert joined.where((F.col("e.no_of_results") == 0) & (F.col("a.no_of_results") != 0)).count() == 0


def test_insert_only_keys_are_upsert_inserts(spark, tables_dir):
    upsert = summary.upsert_course_summary(spark, tables_dir)
    inserted = {r["key"] for r in upsert.where(F.col("action") == "inserted").collect()}
    only = {r["key"] for r in summary.insert_only_course_summary(spark, tables_dir).collect()}
    assert inserted == only
    assert upsert.count() == upsert.select("key").distinct().count()


def test_summary_refresh_one_row_per_key(spark, tables_dir):
    refreshed = summary.summary_refresh(spark, tables_dir)
    assert refreshed.count() == refreshed.select("key").distinct().count()


def test_larger_allowance_never_adds_lines(spark, tables_dir):
    small = {r["row_seq"] for r in landing.late_registration_lines(spark, tables_dir, 600).collect()}
    big = {r["row_seq"] for r in landing.late_registration_lines(spark, tables_dir, 7200).collect()}
    assert big <= small


def test_shares_sum_to_one(spark, tables_dir):
    shares = [r["share"] for r in study.group_profile(spark, tables_dir).collect()]
    assert abs(sum(shares) - 1) < 1e-9
    by_inst = study.gender_profile_by_institution(spark, tables_dir).groupBy("institution").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1) < 1e-9 for r in by_inst.collect())


def test_residuals_sum_to_zero(spark, tables_dir):
    total = study.predict_cgpa_scores(spark, tables_dir).agg(F.sum("residual")).first()[0]
    assert abs(total or 0.0) < 1e-6


def test_histogram_counts_match_rows(spark, tables_dir):
    hist = study.score_histogram(spark, tables_dir).groupBy("gender").agg(F.sum("count").alias("n"))
    clean = study.clean_performance(spark, tables_dir).where(F.col("cgpa").isNotNull()).groupBy("gender").count()
    a = {r["gender"]: r["n"] for r in hist.collect()}
    b = {r["gender"]: r["count"] for r in clean.collect()}
    assert a == b


def test_org_lookup_candidates_law(spark, tables_dir):
    rows = registration.org_unit_lookup(spark, tables_dir).collect()
    assert all((r["candidates"] == 1) == (r["dictionary_id"] == r["point_id"]) for r in rows)


def test_sheet_quality_law(spark, tables_dir):
    report = {r["source_file"]: r for r in registration.sheet_quality_report(spark, tables_dir).collect()}
    staged = registration.build_run(spark, tables_dir).staged.groupBy("source_file").count().collect()
    for r in staged:
        q = report[r["source_file"]]
        assert q["lines"] - q["blank_matric"] == r["count"]
