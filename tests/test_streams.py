"""Streaming jobs end where the batch jobs end, whatever the arrival order, and survive restarts."""

from pyspark.sql import functions as F

from registrar import schemas
from registrar.functions import codes
from registrar.functions.text import code_key, is_blank, strip
from registrar.jobs import landing, streams
from registrar.sources.tables import read_table


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_ingest_equals_landing_and_rerun_adds_nothing(spark, sf001):
    cols = schemas.REGISTRATION_LANDING + schemas.REGISTRATION_SHEET
    streamed = streams.registration_stream_ingest(spark, sf001)
    batch = landing.land_registration_sheets(spark, sf001)
    assert _rows(streamed, cols) == _rows(batch, cols)
    again = streams.registration_stream_ingest(spark, sf001)
    assert again.count() == streamed.count() == batch.count()


def test_course_demand_equals_brute_force(spark, sf001):
    lines = read_table(spark, sf001, "registration_rows")
    valid = lines.where(~is_blank("student_number") & ~is_blank("course_code"))
    brute = valid.groupBy(
        code_key("course_code").alias("course_key"),
        F.col("run_session").cast("int").alias("run_session"),
        codes.semester_code("session_name").cast("int").alias("semester_id"),
    ).agg(F.count_distinct(strip("student_number")).alias("students"), F.count_distinct("row_seq").alias("lines"))
    cols = ["course_key", "run_session", "semester_id", "students", "lines"]
    assert _rows(streams.stream_course_demand(spark, sf001), cols) == _rows(brute, cols)
