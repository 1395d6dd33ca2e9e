"""Merging faculties, departments, programmes and courses that are stored twice under different ids.

Rows of one kind whose names match are one unit; the highest id, which imports
use, survives. Units are few, so the table of merged ids is small however many
registrations point at them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar import schemas
from registrar.functions.codes import composite_key, is_numeric_result
from registrar.functions.text import code_key, is_blank, norm, sql_norm, sql_strip
from registrar.operators import summary
from registrar.operators.lookup import org_unit_lookup

#: Name, id and match key of each kind of unit.
UNITS = {
    "faculty": ("faculty", "id", norm),
    "department": ("title", "id", norm),
    "programme": ("description", "id", norm),
    "course": ("code", "_id", code_key),
}

#: Columns that hold ids of units, by table.
UNIT_IDS = {
    "departments": {"faculty_id_fk": "faculty"},
    "programmes": {"dept_id_fk": "department"},
    "courses": {"dept_id_fk": "department"},
    "students": {"faculty_id_fk": "faculty", "department_id_fk": "department", "programme_id_fk": "programme", "previous_dept": "department"},
    "registrations": {"course_id_fk": "course", "course_dept_id_fk": "department", "student_dept_id_fk": "department", "course_faculty_id_fk": "faculty"},
    "course_summary": {"course_id_fk": "course", "course_dept_id_fk": "department", "student_dept_id_fk": "department", "old_course_dept_id_fk": "department"},
}


def merged_units(faculties: DataFrame, departments: DataFrame, programmes: DataFrame, courses: DataFrame) -> DataFrame:
    """Each id that goes, with the one that survives: kind, merged_id, surviving_id, name_key. Blank names match nothing."""
    tables = zip(UNITS.items(), (faculties, departments, programmes, courses))
    named = [t.select(F.lit(kind).alias("kind"), key(F.col(name)).alias("name_key"), F.col(ident).alias("merged_id")) for (kind, (name, ident, key)), t in tables]
    shared = org_unit_lookup(faculties, departments, programmes, courses).where((F.col("candidates") > 1) & ~is_blank("name_key"))
    pairs = reduce(DataFrame.unionByName, named).join(shared, ["kind", "name_key"]).where("merged_id < dictionary_id")
    survivor = F.max(F.struct(F.col("dictionary_id").alias("surviving_id"), "name_key")).alias("_to")
    return pairs.groupBy("kind", "merged_id").agg(survivor).select("kind", "merged_id", "_to.*")


def with_surviving_ids(df: DataFrame, merged: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace merged ids in these columns (column to kind); NULLs and unknown ids stay. ``_moved`` tells which rows changed."""
    moved = F.lit(False)
    names = df.columns
    for i, (column, kind) in enumerate(columns.items()):
        ids = merged.where(F.col("kind") == kind).select(F.col("merged_id").alias(f"_from{i}"), F.col("surviving_id").alias(f"_to{i}"))
        df = df.join(ids, F.col(column) == F.col(f"_from{i}"), "left")
        moved = moved | F.col(f"_to{i}").isNotNull()
    to = {column: F.coalesce(f"_to{i}", column) for i, column in enumerate(columns)}
    return df.select(*[to[c].alias(c) if c in to else c for c in names], moved.alias("_moved"))


def without_merged(units: DataFrame, merged: DataFrame, kind: str) -> DataFrame:
    """The units of this kind that survive."""
    gone = merged.where(F.col("kind") == kind).select(F.col("merged_id").alias(UNITS[kind][1]))
    return units.join(gone, UNITS[kind][1], "left_anti").select(*units.columns)


def ranked_registrations(registrations: DataFrame, merged: DataFrame) -> DataFrame:
    """All registrations under surviving ids and new keys; of those that share a key, the one with ``_rank`` 1 stays.

    Numeric results come first, then the earliest date, then the lowest stored
    key. ``_old_key`` is the stored key.
    """
    rows = with_surviving_ids(registrations.select(*schemas.REGISTRATIONS, F.col("key").alias("_old_key")), merged, UNIT_IDS["registrations"])
    rows = rows.withColumn("key", composite_key("student_id_fk", "course_id_fk", "session_id_fk"))
    rows = rows.withColumn("_unmarked", ~is_numeric_result("result"))
    order = ["_unmarked", F.col("date_registered").asc_nulls_last(), "_old_key", *[c for c in schemas.REGISTRATIONS if c != "key"]]
    return rows.withColumn("_rank", F.row_number().over(Window.partitionBy("key").orderBy(*order))).drop("_unmarked")


def summary_after_merge(course_summary: DataFrame, ranked: DataFrame, merged: DataFrame, run_ts: Column) -> DataFrame:
    """The next course summary: surviving ids only, and fresh counts wherever a registration moved or went.

    Groups that lost their last registration go; all others stay as stored.
    """
    stored = with_surviving_ids(course_summary, merged, UNIT_IDS["course_summary"]).drop("_moved")
    stored = stored.withColumn("key", composite_key(*schemas.SUMMARY_KEY))
    key = composite_key(*schemas.SUMMARY_KEY).alias("key")
    touched = ranked.where("_moved OR _rank > 1").select(key).distinct()
    live = summary.enrolment_counts(ranked.where("_rank = 1")).select("*", key).join(touched, "key", "left_semi")
    emptied = touched.join(live, "key", "left_anti")
    written = summary.merge_summary(stored, live.drop("key"), run_ts)
    return summary.next_summary(stored.join(emptied, "key", "left_anti"), written)


def _merge_sql() -> str:
    names = {
        "faculty": ("faculties", "id", sql_norm("faculty")),
        "department": ("departments", "id", sql_norm("title")),
        "programme": ("programmes", "id", sql_norm("description")),
        "course": ("courses", "_id", "lower(replace(code, ' ', ''))"),
    }
    keyed = " UNION ALL ".join(f"SELECT '{kind}' AS kind, {ident} AS id, {key} AS k FROM {table}" for kind, (table, ident, key) in names.items())

    def new(column: str, kind: str) -> str:
        return f"COALESCE((SELECT MAX(survivor) FROM m WHERE m.kind = '{kind}' AND m.id = r.{column}), r.{column}) AS {column}"

    moved = ", ".join(new(column, kind) for column, kind in UNIT_IDS["registrations"].items())
    return f"""
WITH u AS ({keyed}),
m AS (SELECT kind, id, MAX(id) OVER (PARTITION BY kind, k) AS survivor FROM u WHERE {sql_strip("k")} <> ''),
n AS (SELECT r.* REPLACE ({moved}), r.key AS old_key FROM registrations r),
x AS (SELECT * REPLACE (concat(student_id_fk, ':', course_id_fk, ':', session_id_fk) AS key) FROM n)
SELECT {", ".join(schemas.REGISTRATIONS)} FROM x
QUALIFY ROW_NUMBER() OVER (PARTITION BY key ORDER BY CASE WHEN regexp_full_match(result, '[0-9]+') THEN 0 ELSE 1 END, date_registered, old_key) = 1
"""


# Reference SQL (DuckDB): the registrations after the merge.
MERGE_DUPLICATE_RECORDS_SQL = _merge_sql()
