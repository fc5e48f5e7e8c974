"""Helpers shared by the jobs: output folders and the expected-result SQL for parsed lines."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cohortkit.sources.storage import fresh_path


def job_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The job's output folder: ``out_dir`` when given, else a fresh one in the work folder."""
    return out_dir.rstrip("/") if out_dir else fresh_path(spark, name)


# DuckDB: every distinct (file, line_no) of score_lines checked the way the jobs check it,
# then the valid ones with id, score, team and batch day. Used as CTEs by the expected-result queries.
SCORE_LINES_CTES_SQL = r"""
score_distinct AS (
    SELECT file, line_no, min(line) AS line, min(arrived) AS first_arrived, count(*) AS copies
    FROM score_lines GROUP BY file, line_no
),
score_split AS (
    SELECT *, rtrim(line, ' ') AS s, string_split(rtrim(line, ' '), ' ') AS f FROM score_distinct
),
score_checked AS (
    SELECT file, line_no, line, first_arrived, copies,
        CASE WHEN s = '' THEN 'empty'
             WHEN len(f) < 2 THEN 'fields'
             WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') THEN 'id'
             WHEN TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'id_range'
             WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'score'
             WHEN coalesce(NOT isfinite(TRY_CAST(f[2] AS DOUBLE)), true) THEN 'score_range'
        END AS reason,
        TRY_CAST(f[1] AS BIGINT) AS id_value, TRY_CAST(f[2] AS DOUBLE) AS score_value
    FROM score_split
),
valid_score_lines AS (
    SELECT file, line_no, first_arrived, id_value AS id, score_value AS score,
        CAST((CAST(id_value AS HUGEINT) - 1) // 5 AS BIGINT) AS team,
        TRY_CAST(regexp_extract(file, '(^|/)scores/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE)
            AS batch_day
    FROM score_checked WHERE reason IS NULL
)"""

# DuckDB: valid roster lines (trailing spaces dropped, signed 64-bit integer text) with id.
ROSTER_LINES_CTES_SQL = r"""
roster_valid AS (
    SELECT file, line_no, line, TRY_CAST(rtrim(line, ' ') AS BIGINT) AS id
    FROM roster_lines
    WHERE regexp_full_match(rtrim(line, ' '), '[+-]?[0-9]+')
      AND TRY_CAST(rtrim(line, ' ') AS BIGINT) IS NOT NULL
)"""
