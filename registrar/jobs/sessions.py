"""Jobs over all landed sessions of a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar import schemas
from registrar.operators.students import one_per_matricno
from registrar.plans.registration_import import StoredTables
from registrar.plans.runs import run_id_for
from registrar.plans.session_imports import import_sessions
from registrar.session import work_root
from registrar.sources.tables import read_table, tables_state


def import_all_sessions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Import every landed session in turn and return the final registrations with each student's number.

    All tables and logs of every import are published under ``store`` (default:
    a folder of these tables under the shared working folder). Registrations
    whose student is unknown keep a NULL ``matricno``.
    """
    sheets = [read_table(spark, tables_dir, name) for name in ("admission_rows", "registration_rows")]
    state = tables_state(spark, tables_dir, "admission_rows", "registration_rows", *StoredTables.NAMES)
    store = store or f"{work_root(spark)}/registrar/import_all_sessions/{run_id_for(state)}"
    tables = import_sessions(spark, *sheets, StoredTables.load(spark, tables_dir), store, state)
    numbers = one_per_matricno(tables.students).select(F.col("_id").alias("student_id_fk"), "matricno")
    registered = tables.registrations.withColumn("session_id_fk", F.col("session_id_fk").cast("long"))
    return registered.join(numbers, "student_id_fk", "left").select("matricno", *schemas.REGISTRATIONS)
