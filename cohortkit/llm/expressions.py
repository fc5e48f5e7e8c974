"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return part words; all else is in
#: them.
SOLID = r"[^\x20\x09-\x0D]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    text = F.coalesce(text, F.lit(""))
    for mark in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return F.array_remove(F.split(text, " ", -1), "")


def solid_chars(text: Column) -> Column:
    """Code points of a text that are not white."""
    return F.length(F.concat_ws("", words(text)))
