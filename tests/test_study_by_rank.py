"""Exact quantiles, the explained gender gap and the study report against numpy, on made-up scores."""

from __future__ import annotations

import numpy as np
import pytest

from registrar.jobs import study
from registrar.operators import stats

CLEAN = "student_id string, gender string, institution string, level string, course string, cgpa double, utme_score double, waec_points int"


@pytest.fixture(scope="module")
def clean(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        gender = [None, "Female", "Male", "Male"][rng.integers(4)] if i else "Female"
        utme, waec = float(rng.normal(250, 40)), int(rng.integers(5, 30))
        cgpa = float(np.clip(1 + utme / 150 + waec / 40 + 0.2 * (gender == "Female") + rng.normal(0, 0.4), 0, 5))
        rows.append((str(i), gender, "u", "100", "c", None if i % 11 == 1 else cgpa, None if i % 13 == 1 else utme, None if i % 17 == 1 else waec))
    return spark.createDataFrame(rows, CLEAN).repartition(6).cache()


def scores(clean, gender):
    return np.array([r["cgpa"] for r in clean.collect() if r["gender"] == gender and r["cgpa"] is not None])


def test_quantiles_of_a_continuous_score(clean):
    found = {r["gender"]: r for r in stats.quantiles(stats.score_counts(clean, "gender"), "gender", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    for gender in (None, "Female", "Male"):
        values = scores(clean, gender)
        assert found[gender]["n"] == len(values)
        assert [found[gender][f"q{i}"] for i in range(5)] == pytest.approx(list(np.quantile(values, [0, 0.25, 0.5, 0.9, 1])), rel=1e-12)


def test_no_statistic_sends_a_gender_to_one_task(spark, clean):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        for found in (stats.box_summary(clean), stats.variance_check(clean), stats.normality_check(clean), stats.flag_outliers(clean, "gender"), stats.handle_missing_scores(clean)):
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" not in plan
            assert "ShuffledHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_gap_equals_least_squares(clean):
    rows = [r for r in clean.collect() if r["gender"] and None not in (r["cgpa"], r["utme_score"], r["waec_points"])]
    y, female = np.array([r["cgpa"] for r in rows]), np.array([float(r["gender"] == "Female") for r in rows])
    found = {r["model"]: r for r in stats.gender_gap_explained(clean).collect()}
    for model, more in (("gender", []), ("gender_and_scores", [[r["utme_score"] for r in rows], [r["waec_points"] for r in rows]])):
        x = np.column_stack([np.ones(len(rows)), female, *more])
        beta, (rss,), *_ = np.linalg.lstsq(x, y, rcond=None)
        df = len(rows) - x.shape[1]
        error = np.sqrt(rss / df * np.linalg.inv(x.T @ x)[1, 1])
        got = found[model]
        assert (got["n"], got["df"]) == (len(rows), df)
        assert (got["gap"], got["std_error"], got["t"]) == pytest.approx((beta[1], error, beta[1] / error), rel=1e-7)
    assert found["gender"]["gap"] == pytest.approx(y[female == 1].mean() - y[female == 0].mean())


@pytest.mark.parametrize("condition", ["gender = 'Male'", "utme_score < 0", "student_id = '0'"])
def test_a_gap_that_is_not_unique_is_null(clean, condition):
    found = stats.gender_gap_explained(clean.where(condition)).collect()
    assert all((r["gap"], r["std_error"], r["t"], r["p"]) == (None,) * 4 for r in found)


def test_report_holds_every_number_of_one_cleaned_table(spark, sf001, tmp_path):
    rows = study.study_report(spark, sf001, str(tmp_path)).collect()
    found = {(r["finding"], r["item"], r["measure"]): r["value"] for r in rows}
    assert len(found) == len(rows)
    for name, key in (("group_profile", "group_value"), ("box_summary", "gender"), ("predict_cgpa", "term"), ("variance_check", None)):
        for row in getattr(study, name)(spark, sf001).collect():
            for measure, value in row.asDict().items():
                if measure != key:
                    assert found[name, row[key] if key else None, measure] == (None if value is None else pytest.approx(value))
    assert found["gender_ttest", "welch", "n1"] == found["box_summary", "Female", "n"]
    from registrar.plans.runs import published_tables

    assert set(published_tables(spark, str(tmp_path))) == {"clean_performance", "flag_outliers", "score_histogram", "density_profile", "findings"}
