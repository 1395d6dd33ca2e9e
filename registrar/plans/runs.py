"""Resumable runs with all-or-nothing publishing, on plain Parquet folders.

A run has an id derived from its inputs and parameters, so a restarted job
finds the work of the attempt that stopped. Every step output is written to
an attempt folder that counts only once Spark has committed it (its
``_SUCCESS`` marker); an attempt cut off mid-write is never read.
Published tables become visible through one manifest row per table, written
in a single job after every table of the run is complete, so readers see all
of a run's tables or none of them.

Everything goes through Spark readers and writers, so the folders may live on
any file system the cluster shares (HDFS, object stores, NFS).
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registrar.session import work_root


@dataclass(frozen=True)
class TablePart:
    """One folder of a published table, minus the partition values later runs replaced."""

    path: str
    column: str | None = None
    exclude: tuple = ()
    schema: str | None = None

    def excluding(self, column: str, values: list) -> TablePart:
        return TablePart(self.path, column, tuple(sorted(set(self.exclude) | set(values))), self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read
        if self.schema:
            reader = reader.schema(StructType.fromJson(json.loads(self.schema)))
        df = reader.parquet(self.path)
        if self.column and self.exclude:
            df = df.where(~F.col(self.column).isin(*self.exclude) | F.col(self.column).isNull())
        return df


def read_parts(spark: SparkSession, parts: list[TablePart]) -> DataFrame:
    """A published table: the union of its parts (columns matched by name)."""
    out = parts[0].read(spark)
    for p in parts[1:]:
        out = out.unionByName(p.read(spark).select(*out.columns))
    return out


class StopRun(RuntimeError):
    """Raised on purpose to stop a run after a given step (used to test restarts)."""


# Version of the layout of saved run state (step outputs, markers, manifests,
# stream state). Raised whenever saved state from earlier code must not be
# resumed; it is part of every run id, so old state is simply never found.
STATE_LAYOUT = 6


def run_id_for(*parts: object) -> str:
    text = "|".join(str(p) for p in (STATE_LAYOUT, *parts))
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def _read_or_none(spark: SparkSession, path: str, merge: bool = False) -> DataFrame | None:
    try:
        reader = spark.read.option("mergeSchema", True) if merge else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def _column(df: DataFrame, name: str, ddl: str):
    return F.col(name) if name in df.columns else F.lit(None).cast(ddl)


class RunFolder:
    """Step outputs of one run under ``<root>/runs/<run_id>``.

    Each step writes ``<step>/attempt=<n>``. Spark's commit protocol leaves a
    ``_SUCCESS`` marker in a folder only once the whole write committed, so a
    step is finished when one of its attempts carries the marker; an attempt
    cut off mid-write has none and is never read. Checking a marker is one
    file-system call and launches no job, and nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str, stop_after: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id
        self.dir = f"{self.root}/runs/{run_id}"
        self.stop_after = stop_after
        self.done: dict[str, str] = {}
        self.schemas: dict[str, str | None] = {}
        self.written: list[str] = []
        self.parts: dict[str, list[TablePart]] = {}

    def _exists(self, path: str) -> bool:
        """Whether ``path`` exists: one file-system call, whatever the folder holds."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    def _find(self, step: str) -> tuple[str | None, int]:
        """The committed attempt of ``step`` (if any) and the next free attempt number."""
        n = 1
        while self._exists(f"{self.dir}/{step}/attempt={n}"):
            if self._exists(f"{self.dir}/{step}/attempt={n}/_SUCCESS"):
                return f"{self.dir}/{step}/attempt={n}", n
            n += 1
        return None, n

    def keep(self, step: str, df: DataFrame, partition_by: list[str] | None = None, csv: dict | None = None) -> DataFrame:
        """Write ``df`` once per run, as Parquet or with these options as CSV, and return it read back from storage."""
        if step not in self.done:
            found, attempt = self._find(step)
            if found is None:
                path = f"{self.dir}/{step}/attempt={attempt}"
                writer = df.write.format("csv" if csv else "parquet").options(**(csv or {}))
                if partition_by:
                    writer = writer.partitionBy(*partition_by)
                writer.save(path)
                self.written.append(step)
                found = path
            self.done[step] = found
            self.schemas[step] = df.schema.json()
            if self.stop_after == step and step in self.written:
                raise StopRun(step)
        # Partition columns keep their written types instead of inferred ones.
        schema = StructType.fromJson(json.loads(self.schemas[step]))
        return self.spark.read.schema(schema).format("csv" if csv else "parquet").options(**(csv or {})).load(self.done[step])

    def publish(
        self,
        tables: dict[str, DataFrame],
        partitions: dict[str, list[str]] | None = None,
        layered: dict[str, tuple[list[TablePart], str, list]] | None = None,
        manifest_root: str | None = None,
        appended: dict[str, list[TablePart]] | None = None,
    ) -> dict[str, DataFrame]:
        """Write every table, then make them visible together through the manifest.

        ``layered`` maps a table to (its current parts, partition column,
        replaced values): only the rows of the replaced values are written; the
        current parts stay where they are, with those values excluded.
        ``appended`` maps a table to the parts that its rows are added to. As a
        run writes its rows once, a repeated run adds nothing.
        """
        parts = self.parts = {}
        layered = layered or {}
        for name, df in tables.items():
            if name in layered:
                base, column, values = layered[name]
                written = df.where(F.col(column).isin(*values))
                self.keep(f"publish_{name}", written, [column])
                kept = [p.excluding(column, values) for p in base]
                step = f"publish_{name}"
                parts[name] = kept + [TablePart(self.done[step], schema=self.schemas.get(step))]
            else:
                step = f"publish_{name}"
                self.keep(step, df, (partitions or {}).get(name))
                parts[name] = [*(appended or {}).get(name, ()), TablePart(self.done[step], schema=self.schemas.get(step))]
        manifest = f"{(manifest_root or self.root).rstrip('/')}/manifest"
        # The "r" keeps the partition value text (an all-digit id would be read as a number).
        marker = f"{manifest}/run_id=r{self.run_id}"
        if not self._exists(f"{marker}/_SUCCESS"):
            rows = [
                (self.run_id, name, p.path, p.column, list(p.exclude), p.schema) for name, ps in parts.items() for p in ps
            ]
            entries = self.spark.createDataFrame(
                rows, "run_id string, table_name string, path string, part_column string, exclude array<bigint>, schema string"
            )
            entries = entries.withColumn("published_ts", F.current_timestamp()).drop("run_id")
            entries.coalesce(1).write.mode("overwrite").parquet(marker)
        return {name: read_parts(self.spark, ps) for name, ps in parts.items()}


def published_tables(spark: SparkSession, root: str) -> dict[str, list[TablePart]]:
    """Parts of each table as last published under ``root`` (empty before any run)."""
    log = _read_or_none(spark, f"{root.rstrip('/')}/manifest", merge=True)
    if log is None:
        return {}
    log = log.select(
        "run_id",
        "table_name",
        "path",
        "published_ts",
        _column(log, "part_column", "string").alias("part_column"),
        _column(log, "exclude", "array<bigint>").alias("exclude"),
        _column(log, "schema", "string").alias("schema"),
    )
    latest = log.groupBy("table_name").agg(F.max_by("run_id", "published_ts").alias("run_id"))
    rows = log.join(latest, ["table_name", "run_id"]).collect()
    # A few rows per table: its parts.
    out: dict[str, list[TablePart]] = {}
    for r in rows:
        part = TablePart(r["path"], r["part_column"], tuple(r["exclude"] or ()), r["schema"])
        out.setdefault(r["table_name"], []).append(part)
    return out


def job_store(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where a job publishes what it makes of a folder of tables, for ``published_tables`` to find."""
    return f"{work_root(spark)}/registrar/{job}/{run_id_for(tables_dir)}"


class ScratchFolder:
    """Step outputs of one job call, each written once as Parquet and read back.

    Used where a job reads a step several times: the step is computed once
    and its lineage is cut, without keeping anything for later calls.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.dir = f"{root.rstrip('/')}/scratch/{uuid.uuid4().hex}"

    def keep(self, step: str, df: DataFrame) -> DataFrame:
        path = f"{self.dir}/{step}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)
