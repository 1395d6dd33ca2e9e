"""Landing jobs: sheet lines as typed tables, and lines that land late.

The folder's ``registration_rows`` and ``admission_rows`` tables stand for
the landed workbook lines; ``registrar.sources.sheets.read_workbooks`` reads
the workbooks themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators.ordering import drop_copies, max_before
from registrar.sources import sheets
from registrar.sources.tables import read_table


def _landed_path(spark: SparkSession, tables_dir: str, table: str) -> str:
    from registrar.plans.runs import run_id_for
    from registrar.session import work_root

    return f"{work_root(spark)}/registrar/landed/{run_id_for(tables_dir)}/{table}"


def land_registration_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land registration lines (normalised headers, '' cells as NULL, one per row_seq).

    Appends to a Parquet table partitioned by ``run_session``; landing the
    same lines again adds nothing. Returns the landed table.
    """
    from registrar import schemas

    target = _landed_path(spark, tables_dir, "registration_rows")
    sheets.append_new_lines(spark, sheets.land_registration_lines(read_table(spark, tables_dir, "registration_rows")), target)
    return spark.read.parquet(target).select(*schemas.REGISTRATION_LANDING, *schemas.REGISTRATION_SHEET)


def land_admission_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land admission lines (normalised headers, '' cells as NULL, one per row_seq); see above."""
    from registrar import schemas

    target = _landed_path(spark, tables_dir, "admission_rows")
    sheets.append_new_lines(spark, sheets.land_admission_lines(read_table(spark, tables_dir, "admission_rows")), target)
    return spark.read.parquet(target).select(*schemas.ADMISSION_LANDING, *schemas.ADMISSION_SHEET)


def late_lines(lines: DataFrame, allowance_seconds: int = 3600) -> DataFrame:
    """Lines that land after some line exported more than the allowance after them."""
    one = drop_copies(lines)
    landed = one.select("landed_ts", "exported_ts")
    before = max_before(landed, "landed_ts", "exported_ts", "_latest_export_before")
    out = one.join(before, "landed_ts", "left")
    late = F.col("_latest_export_before") > F.col("exported_ts") + F.make_dt_interval(secs=F.lit(allowance_seconds))
    delay = F.floor(
        (F.unix_micros(F.col("landed_ts").cast("timestamp")) - F.unix_micros(F.col("exported_ts").cast("timestamp"))) / 1_000_000
    )
    return out.where(late).select(
        "row_seq", "source_file", "run_session", "exported_ts", "landed_ts", delay.cast("long").alias("delay")
    )


def late_registration_lines(spark: SparkSession, tables_dir: str, allowance_seconds: int = 3600) -> DataFrame:
    return late_lines(read_table(spark, tables_dir, "registration_rows"), allowance_seconds)


# Reference SQL (DuckDB): lines landing after a line exported over an hour after them.
LATE_REGISTRATION_LINES_SQL = """
WITH one AS (SELECT * FROM registration_rows QUALIFY row_number() OVER (PARTITION BY row_seq) = 1),
d AS (SELECT landed_ts, MAX(exported_ts) AS m FROM one GROUP BY landed_ts),
p AS (SELECT landed_ts, MAX(m) OVER (ORDER BY landed_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM d)
SELECT o.row_seq, o.source_file, o.run_session, o.exported_ts, o.landed_ts,
       CAST(floor((epoch_us(o.landed_ts) - epoch_us(o.exported_ts)) / 1000000) AS BIGINT) AS delay
FROM one o JOIN p ON o.landed_ts = p.landed_ts
WHERE p.pm > o.exported_ts + INTERVAL 3600 SECOND
"""
