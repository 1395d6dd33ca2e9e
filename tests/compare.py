"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime
import math

import duckdb


def normalise(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def row_key(row) -> tuple:
    return tuple((v is None, str(type(v)), normalise(v)) for v in row)


def sorted_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(normalise(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duckdb_rows(tables_dir: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, expected_cols, expected_rows, digits: int = 9) -> None:
    got = spark_df.collect()
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    a, b = sorted_rows(got, digits), sorted_rows(expected_rows, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
