"""Session enrolments and portal accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar import schemas
from registrar.functions.codes import composite_key
from registrar.functions.text import is_blank, strip
from registrar.operators.ordering import first_per_key

ENROLMENT_REMARK = "filled by script"

# Initial-secret rules for new portal accounts.
FULL_CHAIN = "utme_surname_matric"
SHORT_CHAIN = "utme_matric"
SURNAME_ONLY = "surname"


def session_keys(table: DataFrame, session: int) -> DataFrame:
    """Distinct stored keys of one session ('...:S'); only the key column is read."""
    return table.select("key").where(F.col("key").endswith(f":{session}")).distinct()


def enrol_students(staged: DataFrame, students: DataFrame, enrolments: DataFrame, session: int, run_ts: Column) -> DataFrame:
    """One enrolment per known batch student, at the level of the student's first row."""
    first = first_per_key(staged.select("matric_no", "row_seq", "level_id"), ["matric_no"], "row_seq")
    ids = students.select(F.col("matricno").alias("matric_no"), "_id")
    keyed = first.join(ids, "matric_no").withColumn("key", composite_key("_id", F.lit(session)))
    new = keyed.join(session_keys(enrolments, session), "key", "left_anti")
    return new.select(
        F.col("_id").alias("student_id_fk"),
        F.lit(session).cast("long").alias("session_id_fk"),
        F.lit(1).alias("semester_id_fk"),
        F.col("level_id").cast("int").alias("lev_id_fk"),
        F.lit(1).alias("has_registered"),
        F.lit("").alias("last_mod_by"),
        run_ts.cast("timestamp_ntz").alias("last_mod_ts"),
        "key",
        F.col("matric_no").alias("matricno"),
        F.lit("active").alias("academic_status"),
        F.lit(ENROLMENT_REMARK).alias("remark"),
        F.lit(0).alias("is_new"),
    )


def skipped_enrolments(staged: DataFrame, students: DataFrame, enrolments: DataFrame, session: int) -> DataFrame:
    """(student, level) pairs of the batch that produced no new enrolment, with the reason."""
    pairs = staged.groupBy("matric_no", "level_id").agg(F.min("row_seq").alias("_first"))
    pairs = pairs.withColumn("_student_first", F.min("_first").over(Window.partitionBy("matric_no")))
    ids = students.select(F.col("matricno").alias("matric_no"), F.col("_id").alias("student_id_fk"))
    stored = session_keys(enrolments, session).withColumn("_exists", F.lit(True))
    out = (
        pairs.join(ids, "matric_no", "left")
        .withColumn("key", F.when(F.col("student_id_fk").isNotNull(), composite_key("student_id_fk", F.lit(session))))
        .join(stored, "key", "left")
    )
    reason = (
        F.when(F.col("student_id_fk").isNull(), "student_not_found")
        .when(F.col("_exists"), "enrolment_exists")
        .when(F.col("_first") != F.col("_student_first"), "duplicate_in_batch")
    )
    return (
        out.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(F.col("matric_no").alias("matricno"), "level_id", "student_id_fk", "key", "reason")
    )


def provision_accounts(students: DataFrame, accounts: DataFrame, run_ts: Column, rule: str = FULL_CHAIN) -> DataFrame:
    """A new account for every student whose matric number has none.

    The initial secret is meant to be hashed by the consumer and reset at
    first login; it is returned here but never written to a log. The two
    shorter rules leave ``is_new`` NULL.
    """
    lacking = students.join(accounts.select(F.col("username").alias("matricno")), "matricno", "left_anti")
    utme, surname, matric = F.col("utme_no"), F.col("surname"), F.col("matricno")
    if rule == FULL_CHAIN:
        utme_ok = ~is_blank(utme) & (F.lower(strip(utme)) != "none")
        source = F.when(utme_ok, "utme_no").when(~is_blank(surname), "surname").otherwise("matricno")
        secret = F.when(utme_ok, utme).when(~is_blank(surname), F.upper(surname)).otherwise(matric)
    elif rule == SHORT_CHAIN:
        source = F.when(is_blank(utme), "matricno").otherwise("utme_no")
        secret = F.when(is_blank(utme), matric).otherwise(F.upper(utme))
    elif rule == SURNAME_ONLY:
        source = F.lit("surname")
        secret = surname
    else:
        raise ValueError(f"unknown initial-secret rule: {rule}")
    return lacking.select(
        matric.alias("username"),
        secret.alias("initial_secret"),
        source.alias("secret_source"),
        F.lit(1).alias("user_type"),
        F.lit(0).cast("long").alias("sq_id_fk"),
        F.lit(0 if rule == FULL_CHAIN else None).cast("int").alias("is_new"),
        F.lit(0).alias("is_authenticated"),
        run_ts.cast("timestamp_ntz").alias("created_ts"),
    )


def account_rows(new_accounts: DataFrame) -> DataFrame:
    """New accounts as stored (the secret is handed to the hashing step separately)."""
    return new_accounts.select(*schemas.ACCOUNTS)


def account_fallbacks(new_accounts: DataFrame) -> DataFrame:
    """Accounts whose secret did not come from the UTME number; no secret column."""
    return new_accounts.where(F.col("secret_source") != "utme_no").select("username", "secret_source")
