"""What recorded results say about students over the sessions: grade averages, the gender gap, and who stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions.codes import is_numeric_result
from registrar.operators.stats import gender_welch_tests

#: Lowest result of each grade and its points on the five-point scale; lower results have none.
GRADE_POINTS = ((70, 5), (60, 4), (50, 3), (45, 2), (40, 1))
HIGHEST_RESULT = 100
PASS_MARK = 40


def grade_points(result: Column, bands: tuple[tuple[int, int], ...] = GRADE_POINTS) -> Column:
    """Points of a numeric result, from the highest band that it reaches."""
    points = F.lit(0)
    for lowest, value in sorted(bands):
        points = F.when(result >= lowest, value).otherwise(points)
    return points


def student_cgpa(registrations: DataFrame, students: DataFrame, bands: tuple[tuple[int, int], ...] = GRADE_POINTS) -> DataFrame:
    """Grade point average of each student and session, and over all sessions so far, weighted by credit units.

    Results count that are whole numbers up to 100 of courses with units. A
    course taken again in another session counts each time.
    """
    numeric = registrations.where(is_numeric_result("result") & (F.col("course_units") > 0))
    value = F.col("result").try_cast("double")
    counted = numeric.where(value <= HIGHEST_RESULT).select("student_id_fk", "session_id_fk", "course_units", (F.col("course_units") * grade_points(value, bands)).alias("_points"))
    terms = counted.groupBy("student_id_fk", "session_id_fk").agg(F.sum("course_units").alias("units"), F.sum("_points").alias("_points"))
    so_far = Window.partitionBy("student_id_fk").orderBy("session_id_fk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = terms.select("*", F.sum("units").over(so_far).alias("total_units"), F.sum("_points").over(so_far).alias("_total_points"))
    named = totals.join(students.select(F.col("_id").alias("student_id_fk"), "matricno"), "student_id_fk", "left")
    return named.select(
        "student_id_fk",
        "matricno",
        F.col("session_id_fk").cast("long").alias("session_id_fk"),
        "units",
        (F.col("_points") / F.col("units")).alias("gpa"),
        "total_units",
        (F.col("_total_points") / F.col("total_units")).alias("cgpa"),
    )


def final_averages(registrations: DataFrame, bands: tuple[tuple[int, int], ...] = GRADE_POINTS) -> DataFrame:
    """Last cumulative average of each student who has one, to two decimals, and the highest level of any registration.

    Results count as in ``student_cgpa``. Halves are rounded up from the exact
    fraction, in whole numbers.
    """
    value = F.when(is_numeric_result("result") & (F.col("course_units") > 0), F.col("result").try_cast("double"))
    units = F.when(value <= HIGHEST_RESULT, F.col("course_units"))
    sums = registrations.groupBy("student_id_fk").agg(F.max("level_id_fk").alias("level"), F.sum(units).alias("_units"), F.sum(units * grade_points(value, bands)).alias("_points"))
    hundredths = F.expr("(200 * _points + _units) DIV (2 * _units)")
    return sums.where("_units IS NOT NULL").select("student_id_fk", "level", (hundredths / 100).alias("cgpa"))


def gender_results_by_session(registrations: DataFrame, students: DataFrame) -> DataFrame:
    """Mean results of women and men in each session, their gap and its Welch test.

    A student counts once a session, with the mean of their numeric results.
    """
    numeric = registrations.where(is_numeric_result("result")).select("student_id_fk", "session_id_fk", F.col("result").cast("double").alias("_result"))
    scores = numeric.groupBy("student_id_fk", "session_id_fk").agg(F.avg("_result").alias("cgpa"))
    scored = scores.join(students.select(F.col("_id").alias("student_id_fk"), F.col("gender_id").alias("gender")), "student_id_fk")
    tests = gender_welch_tests(scored, F.col("session_id_fk").cast("long").alias("session_id_fk"))
    return tests.select("session_id_fk", "n1", "n2", "mean1", "mean2", (F.col("mean1") - F.col("mean2")).alias("gap"), "t", "df", "p")


def _counted_result() -> Column:
    """The result as a number where it is a whole number up to 100, else NULL."""
    value = F.when(is_numeric_result("result"), F.col("result").try_cast("double"))
    return F.when(value <= HIGHEST_RESULT, value.cast("int"))


def outstanding_courses(registrations: DataFrame, students: DataFrame, pass_mark: int = PASS_MARK) -> DataFrame:
    """Courses that a student has failed and not passed in any session.

    ``status`` and ``course_code`` are those of the last failed attempt, as an
    elective need not be taken again. ``retaking`` tells that the student has
    registered since and has no result yet.
    """
    rows = registrations.withColumn("_result", _counted_result())
    attempt = F.when(F.col("_result").isNotNull(), F.struct("session_id_fk", "course_code", "status"))
    pairs = rows.groupBy("student_id_fk", "course_id_fk").agg(
        F.count("_result").alias("attempts"), F.max("_result").alias("best_result"), F.max(attempt).alias("_last"), F.max("session_id_fk").alias("_latest")
    )
    failed = pairs.where(F.col("best_result") < pass_mark)
    named = failed.join(students.select(F.col("_id").alias("student_id_fk"), "matricno"), "student_id_fk", "left")
    return named.select(
        "student_id_fk",
        "matricno",
        "course_id_fk",
        F.col("_last.course_code").alias("course_code"),
        F.col("_last.status").alias("status"),
        "attempts",
        "best_result",
        F.col("_last.session_id_fk").cast("long").alias("last_attempt"),
        (F.col("_latest") > F.col("_last.session_id_fk")).alias("retaking"),
    )


def course_pass_rates(registrations: DataFrame, pass_mark: int = PASS_MARK) -> DataFrame:
    """How a course went in each session with results, and the change of its pass rate since the last such session."""
    rows = registrations.withColumn("_result", _counted_result())
    counts = rows.groupBy("course_id_fk", F.col("session_id_fk").cast("long").alias("session_id_fk")).agg(
        F.count("*").alias("registered"),
        F.count("_result").alias("examined"),
        F.count_if(F.col("_result") >= pass_mark).alias("passed"),
        F.avg("_result").alias("mean_result"),
        F.stddev_samp("_result").alias("sd_result"),
    )
    rates = counts.where("examined > 0").withColumn("pass_rate", F.col("passed") / F.col("examined"))
    before = F.lag("pass_rate").over(Window.partitionBy("course_id_fk").orderBy("session_id_fk"))
    return rates.withColumn("change", F.col("pass_rate") - before)


def cohort_progression(enrolments: DataFrame) -> DataFrame:
    """For each entry cohort and later session: students enrolled, moved up, repeating, and gone for good.

    A cohort's students share their first session. Only who has no later
    enrolment is gone, so a student who pauses and returns is not.
    """
    levels = enrolments.groupBy(F.col("student_id_fk"), F.col("session_id_fk").cast("long").alias("session_id_fk")).agg(F.max("lev_id_fk").alias("level"))
    student = Window.partitionBy("student_id_fk").orderBy("session_id_fk")
    steps = levels.select(
        F.first("session_id_fk").over(student).alias("cohort"),
        "session_id_fk",
        "level",
        F.lag("level").over(student).alias("_before"),
        F.lead("session_id_fk").over(student).isNull().alias("_last"),
    )
    counts = steps.groupBy("cohort", "session_id_fk").agg(
        F.count("*").alias("enrolled"),
        F.count_if(F.col("level") > F.col("_before")).alias("advanced"),
        F.count_if(F.col("level") == F.col("_before")).alias("repeated"),
        F.count_if("_last").alias("_leaving"),
    )
    # One array of all sessions, so that a cohort also has rows for sessions in which none of it is enrolled.
    sessions = enrolments.select(F.collect_set(F.col("session_id_fk").cast("long"))).scalar()
    sizes = counts.where(F.col("cohort") == F.col("session_id_fk")).select("cohort", F.col("enrolled").alias("cohort_size"), sessions.alias("_all"))
    grid = sizes.select("cohort", "cohort_size", F.explode("_all").alias("session_id_fk")).where("session_id_fk >= cohort")
    earlier = Window.partitionBy("cohort").orderBy("session_id_fk").rowsBetween(Window.unboundedPreceding, -1)
    rows = grid.join(counts, ["cohort", "session_id_fk"], "left").na.fill(0, ["enrolled", "advanced", "repeated", "_leaving"])
    return rows.select(
        "cohort",
        "session_id_fk",
        "cohort_size",
        "enrolled",
        (F.col("enrolled") / F.col("cohort_size")).alias("retention"),
        "advanced",
        "repeated",
        F.coalesce(F.sum("_leaving").over(earlier), F.lit(0)).cast("long").alias("gone"),
    )


# Reference SQL (DuckDB): each average straight from the registrations up to its session.
STUDENT_CGPA_SQL = """
WITH r AS (SELECT student_id_fk AS s, session_id_fk AS t, course_units AS u, CAST(result AS DOUBLE) AS v
           FROM registrations WHERE regexp_full_match(result, '[0-9]+') AND course_units > 0),
c AS (SELECT s, t, u, u * CASE WHEN v < 40 THEN 0 WHEN v < 45 THEN 1 WHEN v < 50 THEN 2 WHEN v < 60 THEN 3 WHEN v < 70 THEN 4 ELSE 5 END AS p
      FROM r WHERE v <= 100),
k AS (SELECT DISTINCT s, t FROM c)
SELECT k.s AS student_id_fk, (SELECT any_value(matricno) FROM students WHERE _id = k.s) AS matricno, k.t AS session_id_fk,
       CAST(SUM(u) FILTER (c.t = k.t) AS BIGINT) AS units, SUM(p) FILTER (c.t = k.t) / SUM(u) FILTER (c.t = k.t) AS gpa,
       CAST(SUM(u) AS BIGINT) AS total_units, SUM(p) / SUM(u) AS cgpa
FROM k JOIN c ON c.s = k.s AND c.t <= k.t GROUP BY k.s, k.t
"""

# Reference SQL (DuckDB): all but the p-value, which DuckDB has no function for.
GENDER_RESULTS_BY_SESSION_SQL = """
WITH m AS (SELECT session_id_fk, student_id_fk, AVG(CAST(result AS DOUBLE)) AS x FROM registrations
           WHERE regexp_full_match(result, '[0-9]+') GROUP BY ALL),
g AS (SELECT session_id_fk, COUNT(*) FILTER (gender_id = 'Female') AS n1, COUNT(*) FILTER (gender_id = 'Male') AS n2,
             AVG(x) FILTER (gender_id = 'Female') AS mean1, AVG(x) FILTER (gender_id = 'Male') AS mean2,
             VAR_SAMP(x) FILTER (gender_id = 'Female') / n1 AS a, VAR_SAMP(x) FILTER (gender_id = 'Male') / n2 AS b
      FROM m JOIN students ON _id = student_id_fk WHERE gender_id IN ('Female', 'Male') GROUP BY session_id_fk)
SELECT session_id_fk, n1, n2, mean1, mean2, mean1 - mean2 AS gap, CASE WHEN a + b > 0 THEN (mean1 - mean2) / sqrt(a + b) END AS t,
       CASE WHEN a + b > 0 THEN (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)) END AS df
FROM g
"""

# Reference SQL (DuckDB): every count by its own look at the enrolments.
COHORT_PROGRESSION_SQL = """
WITH l AS (SELECT student_id_fk AS s, session_id_fk AS t, MAX(lev_id_fk) AS level FROM enrolments GROUP BY ALL),
c AS (SELECT s, MIN(t) AS cohort, MAX(t) AS last FROM l GROUP BY s),
g AS (SELECT DISTINCT c.cohort, l.t FROM c JOIN l ON l.t >= c.cohort),
x AS (SELECT c.*, g.t, now.s IS NOT NULL AS here, now.level AS level,
             (SELECT arg_max(COALESCE(p.level, -1000000), p.t) FROM l p WHERE p.s = c.s AND p.t < g.t) AS before
      FROM g JOIN c USING (cohort) LEFT JOIN l now ON now.s = c.s AND now.t = g.t)
SELECT cohort, t AS session_id_fk, COUNT(*) AS cohort_size, COUNT(*) FILTER (here) AS enrolled, enrolled / cohort_size AS retention,
       COUNT(*) FILTER (level > before AND before > -1000000) AS advanced, COUNT(*) FILTER (level = before) AS repeated,
       COUNT(*) FILTER (last < t) AS gone
FROM x GROUP BY cohort, t
"""

# Reference SQL (DuckDB): failed attempts without a pass anywhere.
OUTSTANDING_COURSES_SQL = """
WITH a AS (SELECT * REPLACE (CAST(result AS DOUBLE) AS result) FROM registrations WHERE regexp_full_match(result, '[0-9]+')),
f AS (SELECT * FROM a WHERE result <= 100 AND NOT EXISTS (
        SELECT 1 FROM a p WHERE p.student_id_fk = a.student_id_fk AND p.course_id_fk = a.course_id_fk AND p.result BETWEEN 40 AND 100)),
g AS (SELECT student_id_fk AS s, course_id_fk AS c, COUNT(*) AS attempts, CAST(MAX(result) AS INTEGER) AS best, MAX(session_id_fk) AS last,
             ARG_MAX({'course_code': course_code, 'status': status}, session_id_fk) AS x FROM f GROUP BY ALL)
SELECT s AS student_id_fk, (SELECT ANY_VALUE(matricno) FROM students WHERE _id = s) AS matricno, c AS course_id_fk,
       x.course_code, x.status,
       attempts, best AS best_result, last AS last_attempt,
       EXISTS (SELECT 1 FROM registrations WHERE student_id_fk = s AND course_id_fk = c AND session_id_fk > last) AS retaking
FROM g
"""

# Reference SQL (DuckDB): each session of a course against the one before it with results.
COURSE_PASS_RATES_SQL = """
WITH r AS (SELECT course_id_fk AS c, session_id_fk AS t, CASE WHEN regexp_full_match(result, '[0-9]+') THEN CAST(result AS DOUBLE) END AS v FROM registrations),
g AS (SELECT c, t, COUNT(*) AS registered, COUNT(*) FILTER (v <= 100) AS examined, COUNT(*) FILTER (v BETWEEN 40 AND 100) AS passed,
             AVG(v) FILTER (v <= 100) AS mean_result, STDDEV_SAMP(v) FILTER (v <= 100) AS sd_result FROM r GROUP BY c, t HAVING examined > 0)
SELECT c AS course_id_fk, t AS session_id_fk, registered, examined, passed, mean_result, sd_result, passed / examined AS pass_rate,
       passed / examined - (SELECT ARG_MAX(b.passed / b.examined, b.t) FROM g b WHERE b.c = g.c AND b.t < g.t) AS change
FROM g
"""
