"""Reading and writing the record tables as Parquet.

Tables live in one folder, one ``<name>.parquet`` file or directory each.
Only the columns a job selects are read (Parquet column pruning), and
filters on plain columns are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tables_state(spark: SparkSession, root: str, *names: str) -> str:
    """A digest of the paths, sizes and times of the tables' files: saved results of other contents are not taken up."""
    return f"{root}|{files_state(spark, *[table_path(root, n) for n in names])}"


def files_state(spark: SparkSession, *paths: str) -> str:
    """The same for any files and folders."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, digest = files.agg(F.count("*"), F.sum(each)).first()
    return f"{count}|{digest}"


#: Options under which text comes back from CSV files exactly as it was: quotes are doubled, and NULL is \\N, unlike ''.
EXACT_CSV = {"header": True, "multiLine": True, "escape": '"', "nullValue": "\\N", "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
