"""The academic-performance study files.

Survey files arrive as CSV with a header. Every column is read as text with a
declared schema (no inference pass over the data), and cleaning decides what
is a number.
"""

from __future__ import annotations

import csv
import functools
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.sources.sheets import normalize_header

STUDY_COLUMNS = ["student_id", "gender", "institution", "level", "course", "cgpa", "waec_grades", "utme_score"]
#: Other names that headers give to the columns.
OTHER_NAMES = {"waec_grade": "waec_grades"}
#: Text stays as it is, also white space and line breaks in quotes; every cell of a line is read, so that lines can be told by their length.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "line", "columnPruning": False}


def _files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The CSV files of the folder under their first lines; only names and headers reach the driver."""
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    lines = lines.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("nth"))
    firsts = lines.groupBy(F.col("file_path").alias("file")).agg(F.min_by("value", F.struct("file_block_start", "nth")).alias("header"))
    return {row["header"]: row["files"] for row in firsts.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()}


def _read_alike(spark: SparkSession, header: str, files: list[str]) -> DataFrame:
    """Lines of files with the same header; ``line`` holds the text of lines that do not fit it."""
    names = [normalize_header(name) for name in next(csv.reader([header]), [])]
    names = [OTHER_NAMES.get(name, name) for name in names]
    schema = ", ".join([*(f"c{i} string" for i in range(len(names))), "line string"])
    # Paths come encoded, and readers take them for patterns.
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file)) for file in files]
    lines = spark.read.options(**CSV_OPTIONS).schema(schema).csv(paths)
    cells = [F.nullif(f"c{names.index(c)}", F.lit("")) if c in names else F.lit(None).cast("string") for c in STUDY_COLUMNS]
    return lines.select(*[cell.alias(c) for cell, c in zip(cells, STUDY_COLUMNS, strict=True)], F.col("_metadata.file_path").alias("source_file"), "line")


def read_study_files(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the folder's CSV files as text, whatever the order of their columns.

    Columns are found by name: trimmed, in any case, with spaces for
    underscores. A missing column is NULL, and so is an empty cell. ``line`` is
    NULL but for lines with more or fewer cells than their header, of which it
    has the text. Files without a line, and blank lines, give no rows. Where
    two columns have one name, the first counts.
    """
    parts = [_read_alike(spark, header, files) for header, files in sorted(_files_by_header(spark, folder).items())]
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in [*STUDY_COLUMNS, "source_file", "line"]))
    return functools.reduce(DataFrame.unionByName, parts or [empty])


def read_study_table(spark: SparkSession, path: str) -> DataFrame:
    """The study landed as Parquet, every column text."""
    return spark.read.parquet(path).select(*[F.col(c).cast("string") for c in STUDY_COLUMNS])
