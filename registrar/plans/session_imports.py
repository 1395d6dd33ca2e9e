"""Importing several sessions in turn, each going on from what the import before it left.

A session's admissions come before its registrations, so that new students
exist with their full details when their courses are registered. Every import
publishes its own tables and logs together. A run folder is named after all
imports before it, so a restarted chain passes over the finished ones and goes
on with the one that stopped.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.plans.admissions_import import AdmissionTables, run_admissions_import
from registrar.plans.registration_import import StoredTables, run_registration_import


def sessions_to_import(admissions: DataFrame, registrations: DataFrame) -> list[tuple[int, str, str]]:
    """Each session found in either sheet, ascending, with the landing time of its last line in each.

    A session that one sheet lacks takes the other's time there.
    """
    landed = [df.select("run_session", F.col("landed_ts").alias(name)) for name, df in (("admitted", admissions), ("registered", registrations))]
    both = landed[0].unionByName(landed[1], allowMissingColumns=True)
    last = both.groupBy("run_session").agg(F.max("admitted").alias("admitted"), F.max("registered").alias("registered"))
    rows = last.where("run_session IS NOT NULL").orderBy("run_session").collect()  # one row per academic year
    return [(r["run_session"], str(r["admitted"] or r["registered"]), str(r["registered"] or r["admitted"])) for r in rows]


def import_sessions(spark: SparkSession, admissions: DataFrame, registrations: DataFrame, tables: StoredTables, store: str, source: str = "") -> StoredTables:
    """Run (or resume) both imports of every landed session and return the tables they leave.

    ``store`` is a folder shared by the cluster, ``source`` names the inputs.
    """
    done = source
    for session, admitted, registered in sessions_to_import(admissions, registrations):
        before = AdmissionTables(tables.faculties, tables.departments, tables.programmes, tables.students, tables.accounts)
        published = run_admissions_import(spark, admissions, before, store, session, admitted, source=done)
        tables = replace(tables, students=published["students"], accounts=published["accounts"])
        result = run_registration_import(spark, registrations, tables, store, session, registered, source=done)
        tables = tables.followed_by(spark, result.parts)
        done = f"{done}|{session}"
    return tables
