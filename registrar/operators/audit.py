"""Audit trail and run reports of a registration import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar import schemas


def _audit_part(df: DataFrame, log: str, matricno=None, row_seq=None, code=None, reason=None) -> DataFrame:
    def c(v, t):
        if v is None:
            return F.lit(None).cast(t)
        return (F.col(v) if isinstance(v, str) else v).cast(t)

    return df.select(
        F.lit(log).alias("log"),
        c(matricno, "string").alias("matricno"),
        c(row_seq, "long").alias("row_seq"),
        c(code, "string").alias("code"),
        c(reason, "string").alias("reason"),
    )


def consolidate_audit(
    new_courses: DataFrame,
    events: DataFrame,
    skipped_students: DataFrame,
    skipped_enrolments: DataFrame,
    new_accounts: DataFrame,
    skipped_registrations: DataFrame,
    unknown_courses: DataFrame,
) -> DataFrame:
    """Seven logs in one table; an empty log gets one marker row with reason 'empty'.

    Account rows contribute only the matric number and the secret's source,
    never the secret itself.
    """
    fallbacks = new_accounts.where(F.col("secret_source") != "utme_no")
    parts = [
        _audit_part(new_courses, "new_courses", row_seq="row_seq", code="code", reason=F.lit("added")),
        _audit_part(events, "department_changes", matricno="matricno", row_seq="row_seq", reason=F.lit("moved")),
        _audit_part(skipped_students, "skipped_students", matricno="matricno", row_seq="row_seq", reason=F.lit("unresolved")),
        _audit_part(skipped_enrolments, "skipped_enrolments", matricno="matricno", reason="reason"),
        _audit_part(fallbacks, "account_fallbacks", matricno="username", reason="secret_source"),
        _audit_part(skipped_registrations, "skipped_registrations", matricno="matricno", row_seq="row_seq", reason="reason"),
        _audit_part(unknown_courses, "unknown_courses", matricno="matricno", row_seq="row_seq", code="course_code", reason="reason"),
    ]
    entries = parts[0]
    for p in parts[1:]:
        entries = entries.unionByName(p)
    spark = entries.sparkSession
    names = spark.createDataFrame([(n,) for n in schemas.AUDIT_LOGS], "log string")
    empty = names.join(entries.select("log").distinct(), "log", "left_anti")
    markers = empty.select(
        "log",
        F.lit(None).cast("string").alias("matricno"),
        F.lit(None).cast("long").alias("row_seq"),
        F.lit(None).cast("string").alias("code"),
        F.lit("empty").alias("reason"),
    )
    return entries.unionByName(markers)


# The (stage, action) rows every run report carries, zero counts included.
RUN_SUMMARY_ROWS = [
    ("courses", "inserted"),
    ("staging", "inserted"),
    ("staging", "skipped"),
    ("students", "inserted"),
    ("students", "updated"),
    ("students", "skipped"),
    ("department_changes", "logged"),
    ("enrolments", "inserted"),
    ("enrolments", "skipped"),
    ("accounts", "inserted"),
    ("accounts", "logged"),
    ("registrations", "updated"),
    ("registrations", "inserted"),
    ("registrations", "skipped"),
    ("registrations", "dropped"),
    ("unknown_courses", "logged"),
    ("course_summary", "inserted"),
    ("course_summary", "updated"),
    ("course_summary", "deleted"),
]


def count_rows(spark: SparkSession, tagged: list[tuple[str, str, DataFrame]], all_rows: list[tuple[str, str]]) -> DataFrame:
    """Row counts of several DataFrames as (stage, action, rows), listing zeros too."""
    parts = [df.select(F.lit(stage).alias("stage"), F.lit(action).alias("action")) for stage, action, df in tagged]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("stage", "action").agg(F.count(F.lit(1)).alias("rows"))
    order = spark.createDataFrame([(s, a, i) for i, (s, a) in enumerate(all_rows)], "stage string, action string, _pos int")
    out = order.join(counts, ["stage", "action"], "left")
    return out.orderBy("_pos").select("stage", "action", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def table_growth(spark: SparkSession, before: dict[str, DataFrame | None], after: dict[str, DataFrame]) -> DataFrame:
    """Rows before and after per target table; a missing table counts as empty."""
    parts = []
    for name in schemas.IMPORT_TABLES:
        if before.get(name) is not None:
            parts.append(before[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("_before"), F.lit(0).alias("_after")))
        parts.append(after[name].select(F.lit(name).alias("table_name"), F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table_name").agg(
        F.sum("_before").cast("long").alias("rows_before"), F.sum("_after").cast("long").alias("rows_after")
    )
    order = spark.createDataFrame([(n, i) for i, n in enumerate(schemas.IMPORT_TABLES)], "table_name string, _pos int")
    out = order.join(counts, "table_name", "left").orderBy("_pos")
    before_c = F.coalesce("rows_before", F.lit(0)).cast("long")
    after_c = F.coalesce("rows_after", F.lit(0)).cast("long")
    return out.select("table_name", before_c.alias("rows_before"), after_c.alias("rows_after"), (after_c - before_c).alias("added"))
