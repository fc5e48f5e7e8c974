"""Line tables: one row per line of a delivered text file.

Every table has ``line`` (the text as delivered) and ``line_no`` (zero-based position in
its file), plus ``file`` or ``dataset`` naming the file, and for score lines ``arrived``.

The batch jobs take their tables from a folder of Parquet tables or, by name, as DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SCORE_LINES = "score_lines"
ROSTER_LINES = "roster_lines"
PERSON_LINES = "person_lines"
ADDRESS_LINES = "address_lines"
POINT_LINES = "point_lines"
CENTER_LINES = "center_lines"
SCORE_RESENDS = "score_resends"

#: A folder that holds ``<table>.parquet``, or the tables themselves by name.
LineTables = str | Mapping[str, DataFrame]


def read_table(spark: SparkSession, data_dir: LineTables, name: str) -> DataFrame:
    """Table ``name``, given as a DataFrame or stored as ``<data_dir>/<name>.parquet``."""
    if isinstance(data_dir, str):
        return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return data_dir[name]


def score_lines(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    return read_table(spark, data_dir, SCORE_LINES).select("file", "line_no", "line", "arrived")


def score_resends(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    return read_table(spark, data_dir, SCORE_RESENDS).select("file", "line_no", "line", "arrived")


def roster_lines(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    return read_table(spark, data_dir, ROSTER_LINES).select("file", "line_no", "line")


def person_lines(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    return read_table(spark, data_dir, PERSON_LINES).select("file", "line_no", "line")


def address_lines(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    return read_table(spark, data_dir, ADDRESS_LINES).select("file", "line_no", "line")


def point_lines(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    return read_table(spark, data_dir, POINT_LINES).select("dataset", "line_no", "line")


def center_lines(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    return read_table(spark, data_dir, CENTER_LINES).select("dataset", "line_no", "line")
