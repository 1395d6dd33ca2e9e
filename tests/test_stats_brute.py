"""Study statistics against direct numpy computations on the collected clean rows."""

import math

import numpy as np
import pytest

from registrar.jobs import study


@pytest.fixture(scope="module")
def clean(spark, sf01):
    return [r.asDict() for r in study.clean_performance(spark, sf01).collect()]


def _cgpa(clean, gender):
    return np.array([r["cgpa"] for r in clean if r["gender"] == gender and r["cgpa"] is not None])


def test_ttest_statistics(spark, sf01, clean):
    f, m = _cgpa(clean, "Female"), _cgpa(clean, "Male")
    rows = {r["method"]: r for r in study.gender_ttest(spark, sf01).collect()}
    v1, v2 = f.var(ddof=1), m.var(ddof=1)
    welch_t = (f.mean() - m.mean()) / math.sqrt(v1 / len(f) + v2 / len(m))
    sp2 = ((len(f) - 1) * v1 + (len(m) - 1) * v2) / (len(f) + len(m) - 2)
    pooled_t = (f.mean() - m.mean()) / math.sqrt(sp2 * (1 / len(f) + 1 / len(m)))
    assert rows["welch"]["t"] == pytest.approx(welch_t, rel=1e-9)
    assert rows["pooled"]["t"] == pytest.approx(pooled_t, rel=1e-9)
    assert 0 <= rows["welch"]["p"] <= 1


def test_t_tail_matches_published_value(spark):
    from pyspark.sql import functions as F

    from registrar.operators.stats import f_upper_p, t_two_sided_p

    # Published critical values: t(10) = 2.228 at p = 0.05; F(2, 10) = 4.103 at p = 0.05.
    row = spark.range(1).select(
        t_two_sided_p(F.lit(2.228139), F.lit(10.0)).alias("t"), f_upper_p(F.lit(4.102821), F.lit(2.0), F.lit(10.0)).alias("f")
    ).first()
    assert row["t"] == pytest.approx(0.05, abs=1e-5)
    assert row["f"] == pytest.approx(0.05, abs=1e-5)


def test_density(spark, sf01, clean):
    out = {(r["gender"], round(r["x"], 6)): r for r in study.density_profile(spark, sf01).collect()}
    v = _cgpa(clean, "Female")
    h = v.std(ddof=1) * len(v) ** (-0.2)
    for k in (0, 17, 30, 50):
        x = k * 0.1
        expected = np.exp(-(((x - v) / h) ** 2) / 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
        assert out[("Female", round(x, 6))]["density"] == pytest.approx(expected, rel=1e-9, abs=1e-12)


def test_variance_check(spark, sf01, clean):
    groups = [_cgpa(clean, "Female"), _cgpa(clean, "Male")]
    z = [np.abs(g - np.median(g)) for g in groups]
    n = sum(len(g) for g in z)
    zbar = np.concatenate(z).mean()
    between = sum(len(g) * (g.mean() - zbar) ** 2 for g in z)
    within = sum(((g - g.mean()) ** 2).sum() for g in z)
    w = (n - 2) / 1 * between / within
    row = study.variance_check(spark, sf01).first()
    assert row["w"] == pytest.approx(w, rel=1e-9)
    assert (row["df1"], row["df2"]) == (1, n - 2)


def test_least_squares(spark, sf01, clean):
    rows = [r for r in clean if None not in (r["cgpa"], r["utme_score"], r["waec_points"])]
    x = np.array([[1.0, r["utme_score"], r["waec_points"]] for r in rows])
    y = np.array([r["cgpa"] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fit = {r["term"]: r["value"] for r in study.predict_cgpa(spark, sf01).collect()}
    assert [fit["intercept"], fit["utme_score"], fit["waec_points"]] == pytest.approx(list(beta), rel=1e-7)
    resid = y - x @ beta
    assert fit["r2"] == pytest.approx(1 - (resid**2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-7)
    assert fit["n"] == len(rows)


def test_quartiles_and_outliers(spark, sf01, clean):
    v = _cgpa(clean, "Male")
    q1, q3 = np.percentile(v, [25, 75])
    rows = [r for r in study.flag_outliers(spark, sf01, by="gender").collect() if r["group_value"] == "Male"]
    flagged = sum(r["is_outlier"] for r in rows)
    assert flagged == int(((v < q1 - 1.5 * (q3 - q1)) | (v > q3 + 1.5 * (q3 - q1))).sum())
    approx = {r["gender"]: r for r in study.approx_box_summary(spark, sf01).collect()}["Male"]
    ranks = np.sort(v)
    for p, q in ((0.25, approx["q1"]), (0.5, approx["median"]), (0.75, approx["q3"])):
        exact_rank = p * (len(v) - 1) + 1
        positions = np.nonzero(ranks == q)[0] + 1
        assert min(abs(positions - exact_rank)) <= 0.01 * len(v)


def test_missing_fill(spark, sf01, clean):
    filled = study.handle_missing_scores(spark, sf01, "mean", "gender").collect()
    means = {g: _cgpa(clean, g).mean() for g in ("Female", "Male")}
    for r in filled:
        if r["cgpa_imputed"] and r["gender"] in means:
            assert r["cgpa"] == pytest.approx(means[r["gender"]])
    assert len(filled) == len(clean)
    dropped = study.handle_missing_scores(spark, sf01, "drop").count()
    assert dropped == sum(r["cgpa"] is not None for r in clean)
