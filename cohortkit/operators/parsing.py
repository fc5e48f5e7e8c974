"""Parsing raw line tables into typed rows, with the reason a line is set aside.

Every parser is a narrow projection (no shuffle); de-duplication of re-delivered score lines
is the only step here that groups rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.keys import batch_day_of, team_of
from cohortkit.functions.text import (
    drop_trailing_spaces,
    field,
    is_decimal_text,
    is_finite,
    is_integer_text,
    n_tokens,
    parse_double,
    parse_long,
    split_fields,
    tokens,
)

# Reasons a score line cannot be read, in the order they are checked.
SCORE_REASONS = ("empty", "fields", "id", "id_range", "score", "score_range")

# Score lines whose copies one task merges at a time.
LINES_PER_TASK = 1_000_000

# A readable score line after trailing spaces are dropped: integer text, one space, decimal
# text, then nothing or a space and any further fields.
SCORE_LINE_TEXT = r"(?s)^[+-]?[0-9]+ [+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?( .*)?\z"


def score_parts(line: str = "line") -> tuple:
    """``(id, score, valid)`` columns for ``id score`` lines, without splitting into arrays.

    One anchored regular expression checks the layout; the two fields are cut out with
    ``substring_index``. ``valid`` equals "no reason" in ``with_score_fields``, which explains
    invalid lines but costs more per line.
    """
    stripped = drop_trailing_spaces(line)
    id_value = F.substring_index(stripped, " ", 1).try_cast("bigint")
    score_value = F.substring_index(F.substring_index(stripped, " ", 2), " ", -1).try_cast("double")
    valid = stripped.rlike(SCORE_LINE_TEXT) & id_value.isNotNull() & is_finite(score_value)
    return id_value, score_value, valid


def with_score_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``id``, ``score`` and ``reason`` to lines of the form ``id score``.

    Trailing spaces are dropped and the rest is split on single spaces; fields after the
    second are ignored. ``reason`` is NULL for a valid line, else the first failed check
    of ``SCORE_REASONS``; ``id`` and ``score`` are set only on valid lines.
    """
    stripped = drop_trailing_spaces(line)
    fields = split_fields(stripped)
    id_text, score_text = field(fields, 0), field(fields, 1)
    id_value, score_value = parse_long(id_text), parse_double(score_text)
    reason = (
        F.when(stripped == "", F.lit("empty"))
        .when(F.size(fields) < 2, F.lit("fields"))
        .when(~is_integer_text(id_text), F.lit("id"))
        .when(id_value.isNull(), F.lit("id_range"))
        .when(~is_decimal_text(score_text), F.lit("score"))
        .when(~is_finite(score_value), F.lit("score_range"))
    )
    return (
        lines.withColumn("reason", reason)
        .withColumn("id", F.when(F.col("reason").isNull(), id_value))
        .withColumn("score", F.when(F.col("reason").isNull(), score_value))
    )


def n_line_parts(score_lines: DataFrame) -> int:
    """Partitions that hold about ``LINES_PER_TASK`` of the lines each, and at least one for every core."""
    cores = score_lines.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(score_lines.count() / LINES_PER_TASK))


def copies_together(rows: DataFrame, score_lines: DataFrame) -> DataFrame:
    """``rows``, read from ``score_lines``, with all copies of a line in one partition.

    Few lines have copies, so merging them before the shuffle would hold almost every line of a task's input in
    memory and save nothing. Partitions are sized by lines, as these compress too well to tell by their bytes.
    """
    return rows.repartition(n_line_parts(score_lines), "file", "line_no")


def valid_score_lines(score_lines: DataFrame) -> DataFrame:
    """One row per distinct valid ``(file, line_no)``: id, score, team, batch_day, first_arrived.

    Copies of a line (re-deliveries and repeated rows) carry the same text, so validity is
    decided per row and the copies are merged afterwards; only parsed numbers, not the line
    text, cross the shuffle.
    """
    id_value, score_value, valid = score_parts("line")
    parsed = score_lines.filter(valid).select(
        "file", "line_no", "arrived", id_value.alias("id"), score_value.alias("score")
    )
    distinct = copies_together(parsed, score_lines).groupBy("file", "line_no").agg(
        F.min("id").alias("id"),
        F.min("score").alias("score"),
        F.min("arrived").alias("first_arrived"),
    )
    return distinct.select(
        "file",
        "line_no",
        "id",
        "score",
        team_of("id").alias("team"),
        batch_day_of("file").alias("batch_day"),
        "first_arrived",
    )


def invalid_score_lines(score_lines: DataFrame) -> DataFrame:
    """One row per distinct invalid ``(file, line_no)``: file, line_no, line, reason.

    The cheap check picks the invalid lines first; only those get the ordered reason checks.
    """
    _, _, valid = score_parts("line")
    bad = score_lines.filter(~valid).select("file", "line_no", "line")
    parsed = with_score_fields(bad)
    return parsed.select("file", "line_no", "line", "reason").dropDuplicates(["file", "line_no"])


def with_roster_id(roster_lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``id``: the line without trailing spaces read as a signed 64-bit integer, else NULL."""
    return roster_lines.withColumn("id", parse_long(drop_trailing_spaces(line)))


def valid_roster_lines(roster_lines: DataFrame) -> DataFrame:
    return with_roster_id(roster_lines).filter(F.col("id").isNotNull())


def invalid_roster_lines(roster_lines: DataFrame) -> DataFrame:
    return with_roster_id(roster_lines).filter(F.col("id").isNull()).drop("id")


def with_tokens(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields`` (split on single spaces after dropping trailing spaces) and ``n_fields``."""
    return lines.withColumn("fields", tokens(line)).withColumn("n_fields", n_tokens(line))


def persons(person_lines: DataFrame) -> DataFrame:
    """Person lines with exactly three fields: person_id, name, address_id (text as read)."""
    t = with_tokens(person_lines).filter(F.col("n_fields") == 3)
    return t.select(
        *[c for c in person_lines.columns if c != "line"],
        field("fields", 0).alias("person_id"),
        field("fields", 1).alias("name"),
        field("fields", 2).alias("address_id"),
    )


def addresses(address_lines: DataFrame) -> DataFrame:
    """Address lines with at least two fields: address_id (field 1) and address (field 2)."""
    t = with_tokens(address_lines).filter(F.col("n_fields") >= 2)
    return t.select(
        *[c for c in address_lines.columns if c != "line"],
        field("fields", 0).alias("address_id"),
        field("fields", 1).alias("address"),
    )
