"""Column expressions on small made-up values, odd ones included."""

import pytest
from pyspark.sql import functions as F

from registrar.functions import codes
from registrar.functions.text import cap_first, code_key, is_blank, strip, token, tokens


def one(spark, value, expr, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize(
    "value,expected",
    [("  x ", "x"), (" Chemistry　", "Chemistry"), ("\tA B\n", "A B"), ("", ""), (None, None), (" ", "")],
)
def test_strip_unicode_space(spark, value, expected):
    assert one(spark, value, strip) == expected


@pytest.mark.parametrize("value,expected", [(None, True), ("", True), ("  ", True), ("0", False), ("a", False)])
def test_is_blank(spark, value, expected):
    assert one(spark, value, is_blank) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("mary-jane", "Mary-jane"), ("O'NEIL", "O'neil"), ("émile", "Émile"), ("émile", "Émile"), ("", "")],
)
def test_cap_first(spark, value, expected):
    assert one(spark, value, cap_first) == expected


def test_name_tokens(spark):
    row = spark.createDataFrame([("  tunde  ojo\tkay lee ",)], "v string").select(
        token(tokens("v"), 0).alias("a"), token(tokens("v"), 2).alias("c"), token(tokens("v"), 5).alias("f")
    ).first()
    assert (row["a"], row["c"], row["f"]) == ("tunde", "kay", "")


@pytest.mark.parametrize(
    "value,expected",
    [("100", 1), (" 300", 3), ("200_DE", 2), ("300_de", 3), ("700", None), ("", None), (None, None), ("100.0", None)],
)
def test_level_code(spark, value, expected):
    assert one(spark, value, codes.level_code) == expected


@pytest.mark.parametrize("value,expected", [("67", True), ("0", True), ("67.5", False), ("-1", False), (" 58", False), ("58\n", False), ("", False), ("NA", False), (None, False)])
def test_numeric_result(spark, value, expected):
    assert one(spark, value, codes.is_numeric_result) == expected


@pytest.mark.parametrize("value,expected", [("3", 3), ("-2", 2), ("3.0", None), ("three", None), (" 2 ", 2), ("", None), (None, None), ("+4", 4)])
def test_whole_units(spark, value, expected):
    assert one(spark, value, codes.whole_units) == expected


@pytest.mark.parametrize("value,expected", [("3.0", 3), ("-2.7", 2), ("three", 0), (None, 0), ("NaN", 0), ("1e12", 0)])
def test_decimal_units(spark, value, expected):
    assert one(spark, value, codes.decimal_units) == expected


@pytest.mark.parametrize("value,expected", [("CSC101", 1), ("CSC 301", 1), ("CSC301", 3), ("101", 1), ("mth2x", 2)])
def test_course_level(spark, value, expected):
    assert one(spark, value, codes.course_level) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("2001-03-22", "2001-03-22"), ("2001-03-22 00:00:00", "2001-03-22"), ("29/08/1999", None), ("0000-00-00", None), ("2001-02-30", None), ("", None)],
)
def test_birth_date(spark, value, expected):
    out = one(spark, value, codes.birth_date)
    assert (out.isoformat() if out else None) == expected


@pytest.mark.parametrize("value,expected", [("7 C's", 14), ("5 a's", 20), ("B2", 8), ("e1", 9), ("7 E's", None), ("", None), ("C's", None)])
def test_waec_points(spark, value, expected):
    assert one(spark, value, codes.waec_points) == expected


@pytest.mark.parametrize("value,expected", [("4.50", 4.5), ("NaN", None), ("7.45", None), ("-1.00", None), ("4.8.1", None), (" ", None), ("abc", None)])
def test_bounded_score(spark, value, expected):
    assert one(spark, value, lambda c: codes.bounded_score(c, 0.0, 5.0)) == expected


def test_composite_key_writes_none(spark):
    row = spark.createDataFrame([(1, None, 16)], "a long, b long, c long").select(codes.composite_key("a", "b", "c").alias("k")).first()
    assert row["k"] == "1:None:16"


def test_code_key(spark):
    assert one(spark, " CSC 1 01", code_key) == "csc101"


def test_status_and_semester(spark):
    df = spark.createDataFrame([("required ", "First Semester"), ("core", " first "), (None, None)], "s string, m string")
    out = df.select(codes.status_code("s").alias("s"), codes.semester_code("m").alias("m")).collect()
    assert [(r["s"], r["m"]) for r in out] == [("R", 2), ("C", 1), ("C", 1)]


def test_numbers_with_a_trailing_letter_are_unreadable(spark):
    rows = spark.createDataFrame([("3d",), ("3.5F",), (" 3.5 ",), ("1e1",)], "v string")
    found = rows.select(codes.decimal_units("v"), codes.bounded_score("v", 0, 20)).collect()
    assert [tuple(row) for row in found] == [(0, None), (0, None), (3, 3.5), (10, 10.0)]
