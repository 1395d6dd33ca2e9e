"""Academic-performance study: cleaning and group statistics.

Every statistic is an aggregate (one or two passes, partial aggregation on the
map side) rather than a collect: moments, percentiles and test statistics are
built from ``count``/``avg``/``var_samp``/``percentile`` and combined with
Column arithmetic. Student-t and F tail probabilities use the regularized
incomplete Beta function of the Commons Math library bundled with Spark,
called through the SQL ``reflect`` function, so no Python runs per row.
"""

from __future__ import annotations

import functools
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions import codes
from registrar.functions.text import strip
from registrar.operators.ordering import running_totals
from registrar.sources.scratch import sent_whole_if_small, written_once

# Regularized incomplete Beta function of the Commons Math library in Spark's classpath.
BETA_CLASS = "org.apache.commons.math3.special.Beta"
BETA_METHOD = "regularizedBeta"

FEMALE = "Female"
MALE = "Male"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    call = F.reflect(F.lit(BETA_CLASS), F.lit(BETA_METHOD), x.cast("double"), a.cast("double"), b.cast("double"))
    return call.cast("double")


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t at |t| with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), regularized_beta(x, df / 2, F.lit(0.5)))


def f_upper_p(w: Column, d1: Column, d2: Column) -> Column:
    """Upper tail probability of the F distribution with (d1, d2) degrees of freedom."""
    x = d2 / (d2 + d1 * w)
    return F.when(w.isNotNull() & (w >= 0) & (d1 > 0) & (d2 > 0), regularized_beta(x, d2 / 2, d1 / 2))


# ---------------------------------------------------------------- cleaning


def clean_performance(raw: DataFrame) -> DataFrame:
    """One gender label per sex, numeric CGPA and UTME within range, WAEC grades as points.

    Exactly repeated rows count once; rows that share a student id but differ
    elsewhere all stay.
    """
    rows = raw.distinct()
    return rows.select(
        F.col("student_id"),
        codes.study_gender("gender").alias("gender"),
        strip("institution").alias("institution"),
        strip("level").alias("level"),
        strip("course").alias("course"),
        codes.bounded_score("cgpa", 0.0, 5.0).alias("cgpa"),
        codes.bounded_score("utme_score", 0.0, 400.0).alias("utme_score"),
        codes.waec_points("waec_grades").alias("waec_points"),
    )


def _group_col(by: str | None) -> Column:
    return F.col(by).cast("string") if by else F.lit(None).cast("string")


def score_counts(rows: DataFrame, group: str) -> DataFrame:
    """How often each CGPA occurs in each group (``_c``): all that quantiles, whiskers and moments need."""
    return rows.where(F.col("cgpa").isNotNull()).groupBy(group, "cgpa").agg(F.count(F.lit(1)).alias("_c"))


def quantiles(counts: DataFrame, group: str, probs: list[float]) -> DataFrame:
    """Per group its rows ``n`` and exact quantiles ``q0, q1, ...``, interpolated between neighbours in order.

    Ranks come from running totals over value ranges, so no task needs a whole
    group, however many different values it has.
    """
    ranked = running_totals(counts, group, "cgpa", "_c")
    found = [F.max("_total").alias("n")]
    for i, p in enumerate(probs):
        rank = F.lit(p) * (F.col("_total") - 1)
        found.append(F.min(F.when(F.col("_running") > F.floor(rank), F.col("cgpa"))).alias(f"_lo{i}"))
        found.append(F.min(F.when(F.col("_running") > F.ceil(rank), F.col("cgpa"))).alias(f"_hi{i}"))
    out = ranked.groupBy(group).agg(*found)
    part = [F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1)) for p in probs]
    return out.select(group, "n", *[((1 - w) * F.col(f"_lo{i}") + w * F.col(f"_hi{i}")).alias(f"q{i}") for i, w in enumerate(part)])


def _with_group(rows: DataFrame, group: str, per_group: DataFrame) -> DataFrame:
    """Rows with the columns of their group; ``per_group`` goes to every executor if it is counted small."""
    found = sent_whole_if_small(written_once(per_group.withColumnRenamed(group, "_group"), "groups"))
    return rows.join(found, rows[group].eqNullSafe(found["_group"]), "left").drop("_group")


def _with_gender(counts: DataFrame, per_gender: DataFrame) -> DataFrame:
    """The same by gender, which has three values at most."""
    found = F.broadcast(per_gender.withColumnRenamed("gender", "_gender"))
    return counts.join(found, counts["gender"].eqNullSafe(found["_gender"])).drop("_gender")


def handle_missing_scores(clean: DataFrame, strategy: str = "median", by: str | None = "gender") -> DataFrame:
    """Drop rows without CGPA, or fill it with the group's (or overall) mean or median."""
    if strategy == "drop":
        return clean.where(F.col("cgpa").isNotNull()).withColumn("cgpa_imputed", F.lit(False))
    if strategy not in ("mean", "median"):
        raise ValueError(f"unknown strategy: {strategy}")
    keyed = clean.withColumn("_g", _group_col(by))
    if strategy == "mean":
        fills = keyed.groupBy("_g").agg(F.avg("cgpa").alias("_fill"))
    else:
        fills = quantiles(score_counts(keyed, "_g"), "_g", [0.5]).select("_g", F.col("q0").alias("_fill"))
    imputed = F.col("cgpa").isNull() & F.col("_fill").isNotNull()
    filled = {"cgpa_imputed": imputed, "cgpa": F.coalesce("cgpa", "_fill")}
    return _with_group(keyed, "_g", fills).withColumns(filled).select(*clean.columns, "cgpa_imputed")


def _fences() -> tuple[Column, Column]:
    """1.5 interquartile ranges beyond the quartiles ``q1`` and ``q3``."""
    iqr = F.col("q3") - F.col("q1")
    return F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr


def _quartiles(counts: DataFrame, group: str) -> DataFrame:
    return quantiles(counts, group, [0.25, 0.5, 0.75]).toDF(group, "n", "q1", "median", "q3")


def flag_outliers(clean: DataFrame, by: str | None = None, drop: bool = False) -> DataFrame:
    """Flag CGPA values beyond 1.5 interquartile ranges of their group's quartiles."""
    scored = clean.where(F.col("cgpa").isNotNull()).withColumn("group_value", _group_col(by))
    low, high = _fences()
    out = _with_group(scored, "group_value", _quartiles(score_counts(scored, "group_value"), "group_value"))
    out = out.select("student_id", "group_value", "cgpa", ((F.col("cgpa") < low) | (F.col("cgpa") > high)).alias("is_outlier"))
    return out.where(~F.col("is_outlier")) if drop else out


def group_profile(clean: DataFrame, by: str = "gender") -> DataFrame:
    """Rows, share of all rows, and CGPA count, mean and sample SD per group."""
    g = clean.groupBy(_group_col(by).alias("group_value")).agg(
        F.count(F.lit(1)).alias("students"),
        F.count("cgpa").alias("n_cgpa"),
        F.avg("cgpa").alias("mean_cgpa"),
        F.stddev_samp("cgpa").alias("sd_cgpa"),
    )
    total = F.sum("students").over(Window.partitionBy())
    return g.select(
        "group_value",
        "students",
        (F.col("students") / total).alias("share"),
        "n_cgpa",
        "mean_cgpa",
        "sd_cgpa",
    )


def gender_profile_by_institution(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("institution", "gender").agg(
        F.count(F.lit(1)).alias("students"),
        F.count("cgpa").alias("n_cgpa"),
        F.avg("cgpa").alias("mean_cgpa"),
        F.stddev_samp("cgpa").alias("sd_cgpa"),
    )
    total = F.sum("students").over(Window.partitionBy("institution"))
    return g.select(
        "institution", "gender", "students", (F.col("students") / total).alias("share"), "n_cgpa", "mean_cgpa", "sd_cgpa"
    )


def score_histogram(clean: DataFrame, lo: float = 0.0, hi: float = 5.0, bins: int = 10) -> DataFrame:
    """Equal-width CGPA bins per gender, the top edge in the last bin, empty bins as zero."""
    width = (hi - lo) / bins
    scored = clean.where(F.col("cgpa").isNotNull())
    x = F.col("cgpa")
    guess = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1
    guess = F.when(x < F.lit(lo) + (guess - 1) * F.lit(width), guess - 1).when(
        x >= F.lit(lo) + guess * F.lit(width), guess + 1
    ).otherwise(guess)
    b = F.when(x == F.lit(hi), F.lit(bins)).otherwise(guess)
    counts = (
        scored.where(x.between(lo, hi)).groupBy("gender", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    )
    grid = scored.select("gender").distinct().select("gender", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [grid["gender"].eqNullSafe(counts["gender"]), grid["bin"] == counts["bin"]], "left")
    return out.select(
        grid["gender"],
        grid["bin"].cast("int").alias("bin"),
        (F.lit(lo) + (grid["bin"] - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + grid["bin"] * F.lit(width)).alias("bin_hi"),
        F.coalesce(counts["count"], F.lit(0)).cast("long").alias("count"),
    )


def box_summary(clean: DataFrame, approx: bool = False) -> DataFrame:
    """Quartiles, whiskers and outlier count of CGPA per gender (exact or approximate quartiles)."""
    counts = score_counts(clean, "gender")
    if approx:
        q = clean.groupBy("gender").agg(F.count("cgpa").alias("n"), F.percentile_approx("cgpa", [0.25, 0.5, 0.75], 10000).alias("_q"))
        quartiles = q.where("n > 0").select("gender", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    else:
        quartiles = _quartiles(counts, "gender")
    low, high = _fences()
    x = F.col("cgpa")
    agg = _with_gender(counts, quartiles).groupBy("gender", "n", "q1", "median", "q3").agg(
        F.min(F.when(x >= low, x)).alias("lower_whisker"),
        F.max(F.when(x <= high, x)).alias("upper_whisker"),
        F.sum(F.when((x < low) | (x > high), F.col("_c")).otherwise(0)).alias("n_outliers"),
    )
    iqr = (F.col("q3") - F.col("q1")).alias("iqr")
    return agg.select("gender", "n", "q1", "median", "q3", iqr, "lower_whisker", "upper_whisker", "n_outliers")


def density_profile(clean: DataFrame, points: int = 51, step: float = 0.1) -> DataFrame:
    """Gaussian kernel density of CGPA per gender on a fixed grid (Scott's bandwidth).

    The values are first reduced to (gender, value, count): CGPA has at most a
    few hundred distinct values per group, so the grid expansion works on a
    small table whatever the number of students.
    """
    scored = clean.where(F.col("cgpa").isNotNull())
    stats = scored.groupBy("gender").agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("cgpa").alias("_s"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).select(
        F.col("gender").alias("_sg"), "_n", (F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))).alias("bandwidth")
    )
    values = scored.groupBy("gender", "cgpa").agg(F.count(F.lit(1)).alias("_c"))
    joined = values.join(stats, values["gender"].eqNullSafe(stats["_sg"]), "inner")
    grid = joined.select(
        "_sg", "_n", "bandwidth", "cgpa", "_c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_k")
    )
    x = F.col("_k") * F.lit(step)
    u = (x - F.col("cgpa")) / F.col("bandwidth")
    kernel = F.col("_c") * F.exp(-(u * u) / 2) / F.lit(math.sqrt(2 * math.pi))
    out = grid.groupBy("_sg", "_k", "_n", "bandwidth").agg(F.sum(kernel).alias("_sum"))
    return out.select(
        F.col("_sg").alias("gender"),
        (F.col("_k") * F.lit(step)).alias("x"),
        (F.col("_sum") / (F.col("_n") * F.col("bandwidth"))).alias("density"),
        "bandwidth",
    )


def _pearson(n: Column, cov: Column, vx: Column, vy: Column) -> Column:
    r = F.when((n >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    return F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))


def score_correlation(clean: DataFrame) -> DataFrame:
    """Pearson r of CGPA with UTME score and with WAEC points, on complete pairs."""

    def pair(name: str, other: str) -> DataFrame:
        both = clean.where(F.col("cgpa").isNotNull() & F.col(other).isNotNull())
        agg = both.agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_pop("cgpa", other).alias("_cov"),
            F.var_pop("cgpa").alias("_vx"),
            F.var_pop(F.col(other).cast("double")).alias("_vy"),
        )
        return agg.select(F.lit(name).alias("pair"), "n", _pearson(F.col("n"), F.col("_cov"), F.col("_vx"), F.col("_vy")).alias("r"))

    return pair("cgpa_utme", "utme_score").unionByName(pair("cgpa_waec", "waec_points"))


def _two_group_moments(scored: DataFrame) -> list[Column]:
    g1 = F.col("gender") == FEMALE
    g2 = F.col("gender") == MALE
    return [
        F.count_if(g1).alias("n1"),
        F.count_if(g2).alias("n2"),
        F.avg(F.when(g1, F.col("cgpa"))).alias("mean1"),
        F.avg(F.when(g2, F.col("cgpa"))).alias("mean2"),
        F.var_samp(F.when(g1, F.col("cgpa"))).alias("_v1"),
        F.var_samp(F.when(g2, F.col("cgpa"))).alias("_v2"),
    ]


def _welch(n1: Column, n2: Column, m1: Column, m2: Column, v1: Column, v2: Column) -> tuple[Column, Column]:
    a, b = v1 / n1, v2 / n2
    se = a + b
    t = F.when(se > 0, (m1 - m2) / F.sqrt(se))
    df = F.when(se > 0, (se * se) / ((a * a) / (n1 - 1) + (b * b) / (n2 - 1)))
    return t, df


def gender_ttest(clean: DataFrame) -> DataFrame:
    """Female against Male mean CGPA: pooled and Welch t, df and two-sided p."""
    scored = clean.where(F.col("cgpa").isNotNull() & F.col("gender").isin(FEMALE, MALE))
    m = scored.agg(*_two_group_moments(scored))
    n1, n2, m1, m2, v1, v2 = (F.col(c) for c in ("n1", "n2", "mean1", "mean2", "_v1", "_v2"))
    df_pooled = n1 + n2 - 2
    sp2 = ((n1 - 1) * v1 + (n2 - 1) * v2) / df_pooled
    t_pooled = F.when((df_pooled > 0) & (sp2 > 0), (m1 - m2) / (F.sqrt(sp2) * F.sqrt(1 / n1 + 1 / n2)))
    t_welch, df_welch = _welch(n1, n2, m1, m2, v1, v2)
    base = ["n1", "n2", "mean1", "mean2"]
    pooled = m.select(
        F.lit("pooled").alias("method"), *base, t_pooled.alias("t"), df_pooled.cast("double").alias("df")
    )
    welch = m.select(F.lit("welch").alias("method"), *base, t_welch.alias("t"), df_welch.alias("df"))
    out = pooled.unionByName(welch)
    return out.withColumn("p", t_two_sided_p(F.col("t"), F.col("df")))


def gender_welch_tests(scored: DataFrame, by: Column | str) -> DataFrame:
    """Welch t-test of Female against Male mean scores within each group; t, df and p are NULL where it has no answer."""
    scored = scored.where(F.col("cgpa").isNotNull() & F.col("gender").isin(FEMALE, MALE))
    m = scored.groupBy(by).agg(*_two_group_moments(scored))
    t, df = _welch(*(F.col(c) for c in ("n1", "n2", "mean1", "mean2", "_v1", "_v2")))
    out = m.select(m.columns[0], "n1", "n2", "mean1", "mean2", t.alias("t"), df.alias("df"))
    return out.withColumn("p", t_two_sided_p(F.col("t"), F.col("df")))


def institution_gender_ttests(clean: DataFrame) -> DataFrame:
    """Welch t-test of Female against Male mean CGPA within each institution."""
    return gender_welch_tests(clean, "institution").where((F.col("n1") >= 2) & (F.col("n2") >= 2))


def normality_check(clean: DataFrame) -> DataFrame:
    """Jarque-Bera statistic per gender from population moments; p = exp(-JB/2)."""
    counts = score_counts(clean, "gender")
    c, total = F.col("_c"), F.sum("_c")
    means = counts.groupBy("gender").agg((F.sum(c * F.col("cgpa")) / total).alias("_mean"))
    d = F.col("cgpa") - F.col("_mean")
    m = _with_gender(counts, means).groupBy("gender").agg(
        total.alias("n"), *[(F.sum(c * F.pow(d, k)) / total).alias(f"_m{k}") for k in (2, 3, 4)]
    )
    ok = F.col("_m2") > 0
    skew = F.when(ok, F.col("_m3") / F.pow(F.col("_m2"), 1.5))
    kurt = F.when(ok, F.col("_m4") / (F.col("_m2") * F.col("_m2")) - 3)
    out = m.select("gender", "n", skew.alias("skewness"), kurt.alias("excess_kurtosis"))
    jb = F.col("n") / 6 * (F.col("skewness") * F.col("skewness") + F.col("excess_kurtosis") * F.col("excess_kurtosis") / 4)
    return out.withColumn("jb", jb).withColumn("p", F.exp(-F.col("jb") / 2))


def variance_check(clean: DataFrame) -> DataFrame:
    """Brown-Forsythe (median-centred Levene) test of equal CGPA variance, Female vs Male."""
    counts = score_counts(clean.where(F.col("gender").isin(FEMALE, MALE)), "gender")
    medians = quantiles(counts, "gender", [0.5])
    c, z = F.col("_c"), F.abs(F.col("cgpa") - F.col("q0"))
    per = _with_gender(counts, medians).groupBy("gender").agg(
        F.sum(c).alias("_n"), (F.sum(c * z) / F.sum(c)).alias("_zbar"), (F.sum(c * z * z) / F.sum(c)).alias("_z2")
    )
    per = per.withColumn("_vp", F.greatest(F.col("_z2") - F.col("_zbar") * F.col("_zbar"), F.lit(0.0)))
    tot = per.agg(
        F.sum("_n").alias("N"),
        F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("_n") * F.col("_zbar")) / F.sum("_n")).alias("_zall"),
        F.sum(F.col("_n") * F.col("_vp")).alias("_within"),
        F.collect_list(F.struct("_n", "_zbar")).alias("_groups"),
    )
    between = F.aggregate(
        F.col("_groups"),
        F.lit(0.0),
        lambda acc, g: acc + g["_n"] * (g["_zbar"] - F.col("_zall")) * (g["_zbar"] - F.col("_zall")),
    )
    n, k = F.col("N"), F.col("k")
    w = F.when((k > 1) & (n > k) & (F.col("_within") > 0), ((n - k) / (k - 1)) * between / F.col("_within"))
    out = tot.select(w.alias("w"), (k - 1).cast("int").alias("df1"), (n - k).cast("long").alias("df2"))
    return out.withColumn("p", f_upper_p(F.col("w"), F.col("df1"), F.col("df2")))


def complete_rows(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("cgpa").isNotNull() & F.col("utme_score").isNotNull() & F.col("waec_points").isNotNull())


def predict_cgpa(clean: DataFrame) -> DataFrame:
    """Least-squares fit of CGPA on UTME score and WAEC points: coefficients, R² and n.

    Solved in closed form from one pass of means, variances and covariances
    (the 2x2 normal equations of the centred regressors).
    """
    rows = complete_rows(clean).select("cgpa", "utme_score", F.col("waec_points").cast("double").alias("waec"))
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("cgpa").alias("my"),
        F.avg("utme_score").alias("mu"),
        F.avg("waec").alias("mw"),
        F.var_pop("utme_score").alias("vu"),
        F.var_pop("waec").alias("vw"),
        F.var_pop("cgpa").alias("vy"),
        F.covar_pop("utme_score", "waec").alias("cuw"),
        F.covar_pop("utme_score", "cgpa").alias("cuy"),
        F.covar_pop("waec", "cgpa").alias("cwy"),
    )
    c = {k: F.col(k) for k in ("n", "my", "mu", "mw", "vu", "vw", "vy", "cuw", "cuy", "cwy")}
    det = c["vu"] * c["vw"] - c["cuw"] * c["cuw"]
    b1 = F.when(det != 0, (c["cuy"] * c["vw"] - c["cwy"] * c["cuw"]) / det)
    b2 = F.when(det != 0, (c["cwy"] * c["vu"] - c["cuy"] * c["cuw"]) / det)
    b0 = c["my"] - b1 * c["mu"] - b2 * c["mw"]
    r2 = F.when(c["vy"] > 0, (b1 * c["cuy"] + b2 * c["cwy"]) / c["vy"])
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), b0.alias("value")),
        F.struct(F.lit("utme_score").alias("term"), b1.alias("value")),
        F.struct(F.lit("waec_points").alias("term"), b2.alias("value")),
        F.struct(F.lit("r2").alias("term"), r2.alias("value")),
        F.struct(F.lit("n").alias("term"), c["n"].cast("double").alias("value")),
    )
    return m.select(F.inline(terms)).select("term", F.col("value").cast("double"))


def least_squares(rows: DataFrame, target: str, terms: list[str]) -> list[tuple[float, float] | None]:
    """Coefficient and standard error of each term in a fit with an intercept; None if they are not unique.

    One pass gives the means' cross products, a matrix as wide as the terms,
    which is all that the fit needs however many rows there are.
    """
    columns = [*terms, target]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    found = rows.agg(F.count(F.lit(1)), *[F.covar_pop(F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")) for i, j in pairs]).first()
    n, k = found[0], len(terms)
    free = n - k - 1
    if free < 1:
        return [None] * k
    spread = np.zeros((k + 1, k + 1))
    for (i, j), value in zip(pairs, found[1:], strict=True):
        spread[i, j] = spread[j, i] = value
    scale = np.sqrt(np.diag(spread)[:k])
    if not scale.all() or np.linalg.matrix_rank(spread[:k, :k] / np.outer(scale, scale), tol=1e-10, hermitian=True) < k:
        return [None] * k
    inverse = np.linalg.inv(spread[:k, :k])
    slopes = inverse @ spread[:k, k]
    residual = max(0.0, spread[k, k] - slopes @ spread[:k, k]) * n / free
    return [(float(b), math.sqrt(residual * v / n)) for b, v in zip(slopes, np.diag(inverse), strict=True)]


def gender_gap_explained(clean: DataFrame) -> DataFrame:
    """The CGPA gap of women to men, as it is and with equal UTME score and WAEC points.

    Columns ``model, n, gap, std_error, df, t, p``: the coefficient of being
    female in a least-squares fit, its standard error and its t-test. A fit that
    is not unique, or has no degree of freedom left, gives NULLs.
    """
    rows = complete_rows(clean).where(F.col("gender").isin(FEMALE, MALE)).withColumn("female", (F.col("gender") == FEMALE).cast("int"))
    n = rows.count()
    models = {"gender": ["female"], "gender_and_scores": ["female", "utme_score", "waec_points"]}
    fits = [(name, n, *(least_squares(rows, "cgpa", terms)[0] or (None, None)), n - len(terms) - 1) for name, terms in models.items()]
    out = clean.sparkSession.createDataFrame(fits, "model string, n long, gap double, std_error double, df long")
    out = out.withColumn("t", F.when(F.col("std_error") > 0, F.col("gap") / F.col("std_error")))
    return out.withColumn("p", t_two_sided_p(F.col("t"), F.col("df")))


def study_findings(clean: DataFrame) -> DataFrame:
    """Every number of the study's statistics as ``finding, item, measure, value``."""
    findings = {
        "group_profile": (group_profile(clean), "group_value"),
        "box_summary": (box_summary(clean), "gender"),
        "score_correlation": (score_correlation(clean), "pair"),
        "gender_ttest": (gender_ttest(clean), "method"),
        "normality_check": (normality_check(clean), "gender"),
        "variance_check": (variance_check(clean), None),
        "predict_cgpa": (predict_cgpa(clean), "term"),
    }
    parts = []
    for name, (found, key) in findings.items():
        item = F.col(key) if key else F.lit(None).cast("string")
        values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in found.columns if c != key]
        parts.append(found.select(F.lit(name).alias("finding"), item.alias("item"), F.inline(F.array(*values))))
    return functools.reduce(DataFrame.unionByName, parts)


def predict_cgpa_scores(clean: DataFrame, model: DataFrame) -> DataFrame:
    """Prediction and residual of every complete row under a fitted model (term, value)."""

    def coef(term: str) -> Column:
        return model.where(F.col("term") == term).select("value").scalar()

    rows = complete_rows(clean)
    predicted = coef("intercept") + coef("utme_score") * F.col("utme_score") + coef("waec_points") * F.col("waec_points")
    return rows.select("student_id", "cgpa", predicted.alias("predicted")).withColumn(
        "residual", F.col("cgpa") - F.col("predicted")
    )


def _clean_performance_sql() -> str:
    from registrar.functions.text import sql_norm, sql_strip

    def score(col: str, hi: int) -> str:
        x = f"TRY_CAST({sql_strip(col)} AS DOUBLE)"
        return f"CASE WHEN NOT isnan({x}) AND {x} BETWEEN 0 AND {hi} THEN {x} END"

    w = sql_strip("waec_grades")
    count_form = f"regexp_extract({w}, '^([0-9]+) ([A-Za-z])''s$', 1)"
    letter = f"upper(regexp_extract({w}, '^([0-9]+) ([A-Za-z])''s$', 2))"
    digit = f"regexp_extract({w}, '^[A-Za-z]([0-9])$', 1)"
    points = (
        f"CAST(CASE WHEN {count_form} <> '' THEN TRY_CAST({count_form} AS INTEGER) * "
        f"(CASE {letter} WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1 END) "
        f"WHEN {digit} <> '' THEN 10 - CAST({digit} AS INTEGER) END AS INTEGER)"
    )
    g = sql_norm("gender")
    return f"""
SELECT student_id,
       CASE WHEN {g} IN ('m', 'male', 'man') THEN 'Male' WHEN {g} IN ('f', 'female', 'woman') THEN 'Female' END
           AS gender,
       {sql_strip('institution')} AS institution, {sql_strip('level')} AS level, {sql_strip('course')} AS course,
       {score('cgpa', 5)} AS cgpa, {score('utme_score', 400)} AS utme_score, {points} AS waec_points
FROM (SELECT DISTINCT * FROM performance)
"""


# Reference SQL (DuckDB) for the cleaned study rows and the statistics built on them.
CLEAN_PERFORMANCE_SQL = _clean_performance_sql()

GROUP_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_PERFORMANCE_SQL}),
g AS (
    SELECT gender AS group_value, CAST(COUNT(*) AS BIGINT) AS students, CAST(COUNT(cgpa) AS BIGINT) AS n_cgpa,
           AVG(cgpa) AS mean_cgpa, STDDEV_SAMP(cgpa) AS sd_cgpa
    FROM clean GROUP BY gender
)
SELECT group_value, students, CAST(students AS DOUBLE) / SUM(students) OVER () AS share, n_cgpa, mean_cgpa, sd_cgpa
FROM g
"""

BOX_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_PERFORMANCE_SQL}),
q AS (
    SELECT gender, CAST(COUNT(*) AS BIGINT) AS n, quantile_cont(cgpa, 0.25) AS q1, quantile_cont(cgpa, 0.5) AS median,
           quantile_cont(cgpa, 0.75) AS q3
    FROM clean WHERE cgpa IS NOT NULL GROUP BY gender
)
SELECT q.gender, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       MIN(c.cgpa) FILTER (WHERE c.cgpa >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(c.cgpa) FILTER (WHERE c.cgpa <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CAST(COUNT(*) FILTER (WHERE c.cgpa < q.q1 - 1.5 * (q.q3 - q.q1) OR c.cgpa > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT)
           AS n_outliers
FROM clean c JOIN q ON c.gender IS NOT DISTINCT FROM q.gender
WHERE c.cgpa IS NOT NULL
GROUP BY q.gender, q.n, q.q1, q.median, q.q3
"""

SCORE_CORRELATION_SQL = f"""
WITH clean AS ({CLEAN_PERFORMANCE_SQL}),
p AS (
    SELECT 'cgpa_utme' AS pair, COUNT(*) AS n, COVAR_POP(cgpa, utme_score) AS c, VAR_POP(cgpa) AS vx,
           VAR_POP(utme_score) AS vy
    FROM clean WHERE cgpa IS NOT NULL AND utme_score IS NOT NULL
    UNION ALL
    SELECT 'cgpa_waec', COUNT(*), COVAR_POP(cgpa, waec_points), VAR_POP(cgpa), VAR_POP(waec_points)
    FROM clean WHERE cgpa IS NOT NULL AND waec_points IS NOT NULL
)
SELECT pair, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN LEAST(GREATEST(c / SQRT(vx * vy), -1.0), 1.0) END AS r
FROM p
"""

NORMALITY_CHECK_SQL = f"""
WITH clean AS ({CLEAN_PERFORMANCE_SQL}),
m AS (SELECT gender, AVG(cgpa) AS mu FROM clean WHERE cgpa IS NOT NULL GROUP BY gender),
k AS (
    SELECT c.gender, CAST(COUNT(*) AS BIGINT) AS n, AVG(POWER(c.cgpa - m.mu, 2)) AS m2,
           AVG(POWER(c.cgpa - m.mu, 3)) AS m3, AVG(POWER(c.cgpa - m.mu, 4)) AS m4
    FROM clean c JOIN m ON c.gender IS NOT DISTINCT FROM m.gender
    WHERE c.cgpa IS NOT NULL GROUP BY c.gender
),
s AS (
    SELECT gender, n, CASE WHEN m2 > 0 THEN m3 / POWER(m2, 1.5) END AS skewness,
           CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS excess_kurtosis
    FROM k
)
SELECT gender, n, skewness, excess_kurtosis,
       n / 6.0 * (skewness * skewness + excess_kurtosis * excess_kurtosis / 4) AS jb,
       EXP(-(n / 6.0 * (skewness * skewness + excess_kurtosis * excess_kurtosis / 4)) / 2) AS p
FROM s
"""

GENDER_PROFILE_BY_INSTITUTION_SQL = f"""
WITH clean AS ({CLEAN_PERFORMANCE_SQL}),
g AS (
    SELECT institution, gender, CAST(COUNT(*) AS BIGINT) AS students, CAST(COUNT(cgpa) AS BIGINT) AS n_cgpa,
           AVG(cgpa) AS mean_cgpa, STDDEV_SAMP(cgpa) AS sd_cgpa
    FROM clean GROUP BY institution, gender
)
SELECT institution, gender, students, CAST(students AS DOUBLE) / SUM(students) OVER (PARTITION BY institution) AS share,
       n_cgpa, mean_cgpa, sd_cgpa
FROM g
"""

SCORE_HISTOGRAM_SQL = f"""
WITH clean AS ({CLEAN_PERFORMANCE_SQL}),
s AS (SELECT gender, cgpa FROM clean WHERE cgpa IS NOT NULL),
b AS (
    SELECT gender, CASE WHEN cgpa = 5 THEN 10 ELSE CAST(floor(cgpa / 0.5) AS INTEGER) + 1 END AS bin
    FROM s WHERE cgpa BETWEEN 0 AND 5
),
grid AS (SELECT gender, CAST(unnest(range(1, 11)) AS INTEGER) AS bin FROM (SELECT DISTINCT gender FROM s))
SELECT grid.gender, grid.bin, (grid.bin - 1) * 0.5 AS bin_lo, grid.bin * 0.5 AS bin_hi, CAST(COUNT(b.bin) AS BIGINT) AS count
FROM grid LEFT JOIN b ON grid.gender IS NOT DISTINCT FROM b.gender AND grid.bin = b.bin
GROUP BY grid.gender, grid.bin
"""

FLAG_OUTLIERS_SQL = f"""
WITH clean AS ({CLEAN_PERFORMANCE_SQL}),
s AS (SELECT student_id, cgpa FROM clean WHERE cgpa IS NOT NULL),
q AS (SELECT quantile_cont(cgpa, 0.25) AS q1, quantile_cont(cgpa, 0.75) AS q3 FROM s)
SELECT s.student_id, CAST(NULL AS VARCHAR) AS group_value, s.cgpa,
       (s.cgpa < q.q1 - 1.5 * (q.q3 - q.q1) OR s.cgpa > q.q3 + 1.5 * (q.q3 - q.q1)) AS is_outlier
FROM s, q
"""

HANDLE_MISSING_SCORES_SQL = f"""
WITH clean AS ({CLEAN_PERFORMANCE_SQL}),
f AS (SELECT gender, median(cgpa) AS fill FROM clean GROUP BY gender)
SELECT c.student_id, c.gender, c.institution, c.level, c.course, coalesce(c.cgpa, f.fill) AS cgpa, c.utme_score,
       c.waec_points, (c.cgpa IS NULL AND f.fill IS NOT NULL) AS cgpa_imputed
FROM clean c LEFT JOIN f ON c.gender IS NOT DISTINCT FROM f.gender
"""

DENSITY_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_PERFORMANCE_SQL}),
s AS (SELECT gender, cgpa FROM clean WHERE cgpa IS NOT NULL),
st AS (
    SELECT gender, COUNT(*) AS n, STDDEV_SAMP(cgpa) * POWER(COUNT(*), -0.2) AS h FROM s
    GROUP BY gender HAVING COUNT(*) >= 2 AND STDDEV_SAMP(cgpa) > 0
),
grid AS (SELECT gender, n, h, CAST(unnest(range(0, 51)) AS DOUBLE) * 0.1 AS x FROM st)
SELECT grid.gender, grid.x,
       SUM(EXP(-POWER((grid.x - s.cgpa) / grid.h, 2) / 2)) / SQRT(2 * PI()) / (grid.n * grid.h) AS density,
       grid.h AS bandwidth
FROM grid JOIN s ON grid.gender IS NOT DISTINCT FROM s.gender
GROUP BY grid.gender, grid.x, grid.n, grid.h
"""

PREDICT_CGPA_SQL = f"""
WITH clean AS ({CLEAN_PERFORMANCE_SQL}),
r AS (SELECT cgpa, utme_score AS u, CAST(waec_points AS DOUBLE) AS w FROM clean
      WHERE cgpa IS NOT NULL AND utme_score IS NOT NULL AND waec_points IS NOT NULL),
m AS (
    SELECT COUNT(*) AS n, AVG(cgpa) AS my, AVG(u) AS mu, AVG(w) AS mw, VAR_POP(u) AS vu, VAR_POP(w) AS vw,
           VAR_POP(cgpa) AS vy, COVAR_POP(u, w) AS cuw, COVAR_POP(u, cgpa) AS cuy, COVAR_POP(w, cgpa) AS cwy
    FROM r
),
b AS (
    SELECT *, (cuy * vw - cwy * cuw) / (vu * vw - cuw * cuw) AS b1, (cwy * vu - cuy * cuw) / (vu * vw - cuw * cuw) AS b2
    FROM m
)
SELECT 'intercept' AS term, my - b1 * mu - b2 * mw AS value FROM b
UNION ALL SELECT 'utme_score', b1 FROM b
UNION ALL SELECT 'waec_points', b2 FROM b
UNION ALL SELECT 'r2', (b1 * cuy + b2 * cwy) / vy FROM b
UNION ALL SELECT 'n', CAST(n AS DOUBLE) FROM b
"""
