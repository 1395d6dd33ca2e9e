"""Intermediate tables written once to the folder that all executors share.

Reading back what was written cuts the lineage: a later step neither repeats
the work nor sees it done differently, also when executors are lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.session import work_root

#: Rows of a few numbers each that may be sent to every executor, some 30 MB.
SMALL_ROWS = 500_000

_made: ContextVar[list[str] | None] = ContextVar("tables_made", default=None)


def written_once(df: DataFrame, name: str = "step") -> DataFrame:
    """The same rows, computed once and read from Parquet under ``<spark.checkpoint.dir>/scratch/``."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/scratch/{name}-{uuid.uuid4().hex}"
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def tables_made() -> Iterator[list[str]]:
    """Lists the tables that ``written_once`` makes in this block, but not those of a block within it."""
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(outer)


def delete_tables(spark: SparkSession, made: list[str]) -> None:
    """Delete tables listed by ``tables_made``, once all that was built on them is written; the list is empty then."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    while made:
        path = hadoop(made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def sent_whole_if_small(written: DataFrame) -> DataFrame:
    """A written table of few number columns, broadcast in joins if it is counted small, else left to a shuffle."""
    return F.broadcast(written) if written.count() <= SMALL_ROWS else written
