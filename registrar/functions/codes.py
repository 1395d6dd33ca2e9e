"""Coding rules that turn sheet text into the ids and flags stored tables use.

Each rule is a Column expression. The value maps are plain dictionaries so a
caller can pass another institution's spellings.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from registrar.functions.text import col_of, norm, norm_or_empty, strip

# Level text (normalised) to level id; direct-entry levels map to their year.
LEVEL_CODES = {
    "100": 1,
    "200": 2,
    "300": 3,
    "400": 4,
    "500": 5,
    "600": 6,
    "200_de": 2,
    "300_de": 3,
}

# Course status text (normalised) to status code; anything else is compulsory.
STATUS_CODES = {
    "compulsory": "C",
    "required": "R",
    "external": "E",
    "elective": "E",
}
DEFAULT_STATUS = "C"

# Insert and update actors stamped on summary rows and catalogue rows.
INSERT_ACTOR = "654321"
UPDATE_ACTOR = "111111"

# Institution time zone for run stamps.
LOCAL_ZONE = "Africa/Lagos"

# Entry levels whose students are admitted in the running session.
ENTRY_LEVELS = ("100", "200_de", "300_de")

# Study gender spellings (normalised) to the one label per sex.
STUDY_GENDERS = {
    "m": "Male",
    "male": "Male",
    "man": "Male",
    "f": "Female",
    "female": "Female",
    "woman": "Female",
}

# WAEC letter grades to points for the "n X's" form.
WAEC_LETTER_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1}


def map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain(*mapping.items())])


def level_code(c: Column | str, codes: dict = LEVEL_CODES) -> Column:
    """Level id from level text, NULL when unknown."""
    return F.try_element_at(map_literal(codes), norm_or_empty(c)).cast("int")


def entry_mode(c: Column | str) -> Column:
    """2 (direct entry) when the normalised level mentions 'de', else 1."""
    return F.when(norm_or_empty(c).contains("de"), F.lit(2)).otherwise(F.lit(1))


def gender_label(c: Column | str) -> Column:
    """'Male' or 'Female' for those words in any case, else 'NA'."""
    n = norm_or_empty(c)
    return F.when(n == "male", "Male").when(n == "female", "Female").otherwise("NA")


def semester_code(c: Column | str) -> Column:
    """1 for a blank or 'first' semester name, else 2."""
    return F.when(norm_or_empty(c).isin("", "first"), F.lit(1)).otherwise(F.lit(2))


def status_code(c: Column | str, codes: dict = STATUS_CODES, default: str = DEFAULT_STATUS) -> Column:
    return F.coalesce(F.try_element_at(map_literal(codes), norm_or_empty(c)), F.lit(default))


def faculty_text(c: Column | str, prefix_len: int = 11) -> Column:
    """Faculty name after the 'Faculty of ' prefix length, stripped; '' for NULL."""
    return F.coalesce(strip(F.substring(col_of(c), prefix_len + 1, 1 << 30)), F.lit(""))


def course_level(code: Column | str) -> Column:
    """The digit right after the code's leading ASCII letters, else 1."""
    digit = F.regexp_extract(col_of(code), r"^[A-Za-z]+([0-9])", 1)
    return F.coalesce(F.when(digit != "", digit.cast("int")), F.lit(1))


def as_decimal(c: Column | str) -> Column:
    """The stripped text as a number; a cast alone would take the letter of ``3d`` or ``3.5F`` for a type mark."""
    text = strip(c)
    return F.when(~text.rlike("[dDfF]$"), text.try_cast("double"))


def decimal_units(c: Column | str) -> Column:
    """|text read as a decimal|, truncated; 0 when unusable."""
    d = as_decimal(c)
    return F.coalesce(F.abs(d).try_cast("int"), F.lit(0))


def whole_units(c: Column | str) -> Column:
    """|signed whole number| of the stripped text; NULL unless digits (or 0)."""
    s = strip(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), F.abs(s.try_cast("long")).try_cast("int"))


def composite_key(*cols: Column | str) -> Column:
    """Ids joined with ':'; a NULL is written as 'None'."""
    return F.concat_ws(":", *[F.coalesce(col_of(c).cast("string"), F.lit("None")) for c in cols])


def is_numeric_result(c: Column | str) -> Column:
    """True when the result is one or more ASCII digits and nothing else."""
    return F.coalesce(col_of(c).rlike(r"^[0-9]+\z"), F.lit(False))


def iso_date(c: Column | str) -> Column:
    """A YYYY-MM-DD text as a date, NULL when not a valid calendar date."""
    s = col_of(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def birth_date(c: Column | str) -> Column:
    """Date of the first token of a date cell (a time part is ignored)."""
    first = F.get(F.split(strip(c), r"(?U)\s+"), 0)
    return iso_date(first)


def study_gender(c: Column | str, labels: dict = STUDY_GENDERS) -> Column:
    return F.try_element_at(map_literal(labels), norm(c))


def waec_points(c: Column | str) -> Column:
    """WAEC grades as points: "n X's" is n times the letter's points; "B2" is 10 - 2."""
    s = strip(c)
    count_form = F.regexp_extract(s, r"^([0-9]+) ([A-Za-z])'s$", 1)
    letter = F.upper(F.regexp_extract(s, r"^([0-9]+) ([A-Za-z])'s$", 2))
    letter_points = F.try_element_at(map_literal(WAEC_LETTER_POINTS), letter)
    grade_digit = F.regexp_extract(s, r"^[A-Za-z]([0-9])$", 1)
    return (
        F.when(count_form != "", count_form.try_cast("int") * letter_points)
        .when(grade_digit != "", 10 - grade_digit.cast("int"))
        .cast("int")
    )


def bounded_score(c: Column | str, lo: float, hi: float) -> Column:
    """Text read as a decimal; NULL if unreadable, NaN or outside [lo, hi]."""
    d = as_decimal(c)
    return F.when(~F.isnan(d) & d.between(lo, hi), d)


def audit_stamp(action: str, run_ts: Column) -> list[Column]:
    """``last_mod_by`` and ``last_mod_ts`` columns for an inserted or updated row."""
    actor = INSERT_ACTOR if action == "insert" else UPDATE_ACTOR
    return [F.lit(actor).alias("last_mod_by"), run_ts.cast("timestamp_ntz").alias("last_mod_ts")]
