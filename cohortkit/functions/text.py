"""Tokenising and validating delivered text.

Lines are split on one literal separator. A line's trailing spaces are dropped first, which
is the same as dropping trailing empty fields when the separator is a space. Validation uses
anchored regular expressions, because Spark's casts forgive things the jobs must reject
(surrounding whitespace, for one).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits: the accepted text of an integer id.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optional sign, digits, an optional fraction and an optional exponent: an ASCII decimal.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

SPACE = " "
COMMA = ","


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_spaces(line: Column | str) -> Column:
    """The line without trailing space characters (tabs and other whitespace stay)."""
    return F.rtrim(col_of(line))


def split_fields(text: Column | str, sep: str = SPACE) -> Column:
    """All fields between single separators, keeping empty ones (two separators in a row)."""
    return F.split(col_of(text), re.escape(sep), -1)


def tokens(line: Column | str, sep: str = SPACE) -> Column:
    """Fields of a line after dropping trailing spaces; an empty line gives ``[""]``."""
    return split_fields(drop_trailing_spaces(line), sep)


def n_tokens(line: Column | str, sep: str = SPACE) -> Column:
    """Number of fields after dropping trailing spaces; 0 when nothing is left."""
    stripped = drop_trailing_spaces(line)
    return F.when(stripped == "", F.lit(0)).otherwise(F.size(split_fields(stripped, sep)))


def field(fields: Column | str, i: int) -> Column:
    """Zero-based field ``i`` of an array of fields, or NULL when there are fewer."""
    return F.get(col_of(fields), i)


def is_integer_text(text: Column | str) -> Column:
    return col_of(text).rlike(INTEGER_TEXT)


def is_decimal_text(text: Column | str) -> Column:
    return col_of(text).rlike(DECIMAL_TEXT)


def is_finite(x: Column | str) -> Column:
    x = col_of(x)
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parse_long(text: Column | str) -> Column:
    """Integer text as BIGINT, or NULL when it is not integer text or leaves 64 bits."""
    text = col_of(text)
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def parse_double(text: Column | str) -> Column:
    """Decimal text as DOUBLE (possibly infinite when too large), or NULL when not decimal."""
    text = col_of(text)
    return F.when(is_decimal_text(text), text.try_cast("double"))
