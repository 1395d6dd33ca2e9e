"""Name-to-id lookups over the reference dimensions.

The institution's tables repeat some names under several ids (other case or
padding). Bulk lookups keep the highest id per normalised name; single-row
lookups keep the lowest. Each lookup is reduced to one row per key *before*
it is joined, so a duplicate name can never multiply fact rows.

Dimension tables are small and fixed in size; joins against them are left to
the planner, which broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
otherwise (AQE re-checks with runtime sizes).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import code_key, norm

HIGHEST = "highest"
LOWEST = "lowest"


def name_lookup(
    dim: DataFrame,
    name_col: str,
    id_col: str,
    key_fn: Callable[[Column], Column] = norm,
    pick: str = HIGHEST,
    key_name: str = "name_key",
    id_name: str = "id",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """One row per match key: the winning id and, optionally, columns of that row."""
    keyed = dim.select(key_fn(F.col(name_col)).alias(key_name), F.col(id_col).alias(id_name), *extra)
    keyed = keyed.where(F.col(key_name).isNotNull() & F.col(id_name).isNotNull())
    chooser = F.max_by if pick == HIGHEST else F.min_by
    if not extra:
        agg = F.max(id_name) if pick == HIGHEST else F.min(id_name)
        return keyed.groupBy(key_name).agg(agg.alias(id_name))
    won = chooser(F.struct(id_name, *extra), F.col(id_name)).alias("_won")
    return keyed.groupBy(key_name).agg(won).select(key_name, "_won.*")


def faculty_lookup(faculties: DataFrame, pick: str = HIGHEST) -> DataFrame:
    return name_lookup(faculties, "faculty", "id", pick=pick, key_name="faculty_key", id_name="faculty_id")


def department_lookup(departments: DataFrame, pick: str = HIGHEST) -> DataFrame:
    return name_lookup(
        departments,
        "title",
        "id",
        pick=pick,
        key_name="department_key",
        id_name="department_id",
        extra=("faculty_id_fk",),
    )


def programme_lookup(programmes: DataFrame, pick: str = HIGHEST) -> DataFrame:
    return name_lookup(programmes, "description", "id", pick=pick, key_name="programme_key", id_name="programme_id")


def course_lookup(courses: DataFrame, pick: str = HIGHEST, key_fn: Callable[[Column], Column] = code_key) -> DataFrame:
    """Course code key to the winning catalogue row's id, unit and department."""
    return name_lookup(
        courses,
        "code",
        "_id",
        key_fn=key_fn,
        pick=pick,
        key_name="code_key",
        id_name="course_id",
        extra=("unit", "dept_id_fk"),
    )


def org_unit_lookup(faculties: DataFrame, departments: DataFrame, programmes: DataFrame, courses: DataFrame) -> DataFrame:
    """Every lookup key with its bulk (highest) and single-row (lowest) winners."""

    def one(kind: str, dim: DataFrame, name_col: str, id_col: str, key_fn) -> DataFrame:
        keyed = dim.select(key_fn(F.col(name_col)).alias("name_key"), F.col(id_col).alias("id"))
        keyed = keyed.where(F.col("name_key").isNotNull())
        return keyed.groupBy("name_key").agg(
            F.lit(kind).alias("kind"),
            F.max("id").alias("dictionary_id"),
            F.min("id").alias("point_id"),
            F.count(F.lit(1)).alias("candidates"),
        )

    parts = [
        one("faculty", faculties, "faculty", "id", norm),
        one("department", departments, "title", "id", norm),
        one("programme", programmes, "description", "id", norm),
        one("course", courses, "code", "_id", code_key),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "name_key", "dictionary_id", "point_id", "candidates")


def _org_lookup_sql() -> str:
    from registrar.functions.text import sql_norm

    def part(kind: str, table: str, name: str, ident: str, key: str) -> str:
        return f"""
SELECT '{kind}' AS kind, {key} AS name_key, MAX({ident}) AS dictionary_id, MIN({ident}) AS point_id,
       CAST(COUNT(*) AS BIGINT) AS candidates
FROM {table} WHERE {name} IS NOT NULL GROUP BY {key}"""

    return " UNION ALL ".join(
        [
            part("faculty", "faculties", "faculty", "id", sql_norm("faculty")),
            part("department", "departments", "title", "id", sql_norm("title")),
            part("programme", "programmes", "description", "id", sql_norm("description")),
            part("course", "courses", "code", "_id", "lower(replace(code, ' ', ''))"),
        ]
    )


# Reference SQL (DuckDB): every lookup key with its bulk and single-row winners.
ORG_UNIT_LOOKUP_SQL = _org_lookup_sql()
