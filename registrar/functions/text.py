"""Text cleaning expressions shared by every job.

All helpers build native Column expressions so they stay inside whole-stage
codegen. Sheet text arrives with any padding, including tabs and no-break
spaces, which Spark's ``trim`` leaves alone; ``strip`` therefore removes every
Unicode white-space character at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, in code-point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Java regular expression in Unicode mode: \s is the same White_Space set.
_ANY_SPACE = r"(?U)\s+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL.

    ``btrim`` with an explicit character set, not a regular expression: it
    runs at the speed of Spark's own ``trim``.
    """
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def norm(c: Column | str) -> Column:
    """Match key for names: stripped and lower-cased; NULL stays NULL."""
    return F.lower(strip(c))


def norm_or_empty(c: Column | str) -> Column:
    """``norm`` with NULL read as the empty string."""
    return F.coalesce(norm(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """NULL, or nothing but white space."""
    return F.coalesce(strip(c) == "", F.lit(True))


def empty_to_null(c: Column | str) -> Column:
    """A cell that is exactly '' becomes NULL; anything else is kept as is."""
    return F.when(col_of(c) != "", col_of(c))


def code_key(c: Column | str) -> Column:
    """Course-code match key: every plain space removed, lower-cased."""
    return F.lower(F.replace(col_of(c), F.lit(" "), F.lit("")))


def stripped_code_key(c: Column | str) -> Column:
    """Course-code match key of the stripped code."""
    return code_key(strip(c))


def tokens(c: Column | str) -> Column:
    """White-space separated tokens of the stripped text ([''] for blank)."""
    return F.split(strip(c), _ANY_SPACE)


def token(arr: Column, i: int) -> Column:
    """Token ``i`` (0-based) or '' when the text has fewer tokens."""
    return F.coalesce(F.get(arr, i), F.lit(""))


def cap_first(c: Column | str) -> Column:
    """First character upper-cased, the rest lower-cased (per code point)."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def cap_tokens_from(arr: Column, start: int) -> Column:
    """Tokens from ``start`` (0-based) on, each capitalised, joined by one space."""
    rest = F.slice(arr, F.lit(start + 1), F.greatest(F.size(arr), F.lit(0)))
    return F.coalesce(F.array_join(F.transform(rest, cap_first), " "), F.lit(""))


# The same white-space set for DuckDB's RE2 engine, whose \s is ASCII only;
# used by the reference SQL that checks the jobs.
SQL_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_strip(expr: str) -> str:
    """DuckDB expression stripping Unicode white space from both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g')"


def sql_norm(expr: str) -> str:
    return f"lower({sql_strip(expr)})"


def sql_cap_first(expr: str) -> str:
    return f"(upper(substr({expr}, 1, 1)) || lower(substr({expr}, 2)))"
