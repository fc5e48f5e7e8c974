"""Delimited text: reading lines back and publishing rows as text part files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.text import SPACE, col_of, split_fields
from cohortkit.functions.vectors import vector_text
from cohortkit.sources.storage import materialize


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder of part files: ``[value]``."""
    return spark.read.text(path)


def scan_delimited(
    spark: SparkSession,
    path: str,
    schema: list[tuple[str, str]],
    sep: str = SPACE,
    on_error: str = "fail",
) -> DataFrame:
    """Typed positional columns from delimited lines, without quoting.

    Trailing separators are dropped and extra fields ignored. ``on_error="fail"`` fails the
    job on a missing or unparsable field of a column the query reads; ``"drop"`` skips such
    lines instead.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    stripped = F.regexp_replace(F.col("value"), f"(?:{re.escape(sep)})+\\z", "")
    fields = split_fields(stripped, sep)
    cols = []
    for i, (name, dtype) in enumerate(schema):
        text = F.get(fields, i)
        if on_error == "fail":
            value = F.when(
                text.isNull() | (text == ""),
                F.raise_error(F.concat(F.lit(f"missing field {name} in line: "), F.col("value"))),
            ).otherwise(text.cast(dtype))
        else:
            value = F.when(text != "", text.try_cast(dtype))
        cols.append(value.alias(name))
    out = scan_lines(spark, path).select(*cols)
    if on_error == "drop":
        out = out.dropna(subset=[name for name, _ in schema])
    return out


def not_null_text(c: Column | str, what: str = "value") -> Column:
    """The column as text, failing the job on NULL (a NULL would shift delimited fields)."""
    c = col_of(c)
    return F.when(c.isNull(), F.raise_error(F.lit(f"NULL {what} cannot be written as text"))).otherwise(
        c.cast("string")
    )


def write_lines(df: DataFrame, path: str, line: Column) -> None:
    """Write one text line per row to a new folder; fails if ``path`` exists."""
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_delimited(df: DataFrame, path: str, cols: list[str], sep: str = SPACE) -> None:
    """Write ``cols`` joined by ``sep`` as text lines to a new folder; NULLs fail the job."""
    write_lines(df, path, F.concat_ws(sep, *[not_null_text(c, c) for c in cols]))


def write_template(df: DataFrame, path: str, template: str, cols: list[str]) -> None:
    """Write lines formatted by ``template`` (``%s`` per column), e.g. ``"(%s,%s)"``."""
    write_lines(df, path, F.format_string(template, *[not_null_text(c, c) for c in cols]))


def write_centers(
    centers: DataFrame, path: str, flag: str | None = None, mode: str = "errorifexists"
) -> None:
    """Write each dataset's centers as comma-separated lines, one per cluster in cluster order.

    One folder per dataset (``<path>/dataset=<name>``), readable back as a center file. With
    ``flag`` (a boolean column) each line starts with ``1,`` or ``0,``.
    """
    text = vector_text("center")
    if flag is not None:
        text = F.concat(F.when(F.col(flag), F.lit("1,")).otherwise(F.lit("0,")), text)
    (
        centers.select("dataset", "cluster_id", text.alias("value"))
        .repartition("dataset")
        .sortWithinPartitions("dataset", "cluster_id")
        .select("dataset", "value")
        .write.mode(mode)
        .partitionBy("dataset")
        .text(path)
    )


def write_text_files(lines: DataFrame, path: str, name: str = "file") -> None:
    """Write a line table (``<name>, line_no, line``) as text, one file for each ``name``.

    Every line goes to its place: a text file has a line for each number from 0 to its last, empty where
    the table has none. Numbers must not repeat within a file. Fails if ``path`` exists. Files lie in folders
    named by ``name``, as ``scan_line_table`` reads them. A text file is written by one task, in order.
    """
    before = F.lag("line_no", 1, -1).over(Window.partitionBy(name).orderBy("line_no"))
    missing = F.repeat(F.lit("\n"), (F.col("line_no") - before - 1).cast("int"))
    placed = lines.select(name, F.concat(missing, not_null_text("line")).alias("value"))
    placed.write.mode("errorifexists").partitionBy(name).text(path)


def scan_line_table(spark: SparkSession, path: str, name: str = "file") -> DataFrame:
    """Text files as a line table: ``<name>, line_no, line, arrived``, with exact zero-based line numbers.

    Spark's text source has no row index. Each file split is read by one task in file order,
    so a row's position inside its split is its offset from the split's first row id; a
    split's first line number is the count of lines in the earlier splits of the same file.
    Only one row per split goes through a window or to other tasks, never the lines themselves. ``name`` takes
    the partition column of that name when the folder is partitioned by it (as center files
    written by ``write_centers`` are), else the file path. ``arrived`` is when the file was last modified.
    """
    return scan_counted_lines(spark, path, name)[0]


def scan_counted_lines(spark: SparkSession, path: str, name: str = "file") -> tuple[DataFrame, DataFrame]:
    """The table of ``scan_line_table``, and how many lines each split of a text file has: ``<name>, n_lines``."""
    raw = spark.read.text(path)
    if name in raw.columns:  # as text, where Spark would take a name of digits for a number
        raw = spark.read.schema(f"value string, `{name}` string").text(path)
    source = F.col(name) if name in raw.columns else F.col("_metadata.file_path")
    numbered = raw.select(
        source.alias(name),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrived"),
    )
    # The ids depend on how this read was split, so number the lines from one stored copy.
    numbered = materialize(numbered, "line-table")
    blocks = numbered.groupBy(name, "_path", "_block").agg(
        F.count("*").alias("_n"), F.min("_id").alias("_first")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        name, "_path", "_block", "_n", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    offsets = materialize(offsets, "line-offsets")
    # Broadcast, as a shuffle by split would bring all lines of a long file to a few tasks in every read.
    lines = numbered.join(F.broadcast(offsets.drop(name, "_n")), ["_path", "_block"]).select(
        name, (F.col("_offset") + F.col("_id") - F.col("_first")).alias("line_no"), "line", "arrived"
    )
    return lines, offsets.select(name, F.col("_n").alias("n_lines"))
