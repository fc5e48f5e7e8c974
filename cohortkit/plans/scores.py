"""Jobs over delivered score lines (``id score``): team means, statistics, quarantine, loads.

Every job reads the whole ``score_lines`` table. A line is identified by ``(file, line_no)``
and its copies (re-deliveries, repeated rows) count once. Validity: after dropping trailing
spaces and splitting on single spaces, field 1 is signed 64-bit integer text and field 2 an
ASCII decimal with a finite value; later fields are ignored. Teams are ``(id - 1) / 5``
truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.keys import batch_day_of
from cohortkit.operators.parsing import (
    copies_together,
    invalid_score_lines,
    n_line_parts,
    score_parts,
    valid_score_lines,
    with_score_fields,
)
from cohortkit.operators.ranking import dense_rank_desc
from cohortkit.plans.common import SCORE_LINES_CTES_SQL, job_dir
from cohortkit.sources.storage import materialize
from cohortkit.sources.tables import score_lines
from cohortkit.sources.text import write_delimited, write_template

# Relative accuracy of the quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def team_means(valid: DataFrame) -> DataFrame:
    """Mean score per team over valid lines: the sum over the number of lines present."""
    return valid.groupBy("team").agg(F.avg("score").alias("mean_score"))


def team_mean_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean score of every team of five consecutive ids, with bad lines set aside.

    Publishes ``(team,mean_score)`` text lines under ``<out>/means`` and the invalid lines
    with their reason under ``<out>/quarantine``. Returns ``team, mean_score``.
    """
    out = job_dir(spark, out_dir, "team_mean_report")
    lines = score_lines(spark, data_dir)
    means = materialize(team_means(valid_score_lines(lines)), "team-means")
    write_template(means, f"{out}/means", "(%s,%s)", ["team", "mean_score"])
    invalid_score_lines(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return means


TEAM_MEAN_REPORT_SQL = f"""
WITH {SCORE_LINES_CTES_SQL}
SELECT team, avg(score) AS mean_score FROM valid_score_lines GROUP BY team
"""


def score_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct score line that cannot be read, with the first failed check."""
    return invalid_score_lines(score_lines(spark, data_dir))


SCORE_LINE_QUARANTINE_SQL = f"""
WITH {SCORE_LINES_CTES_SQL}
SELECT file, line_no, line, reason FROM score_checked WHERE reason IS NOT NULL
"""


def parse_scores(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Read score lines into ``id, score``.

    ``on_error="fail"`` fails the whole job on the first malformed line, naming its file,
    line number and reason; ``"drop"`` keeps only valid lines.
    """
    parsed = with_score_fields(lines)
    if on_error == "drop":
        return parsed.filter(F.col("reason").isNull()).select("id", "score")
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'drop'")
    checked = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(
            F.concat(
                F.lit("malformed score line "),
                F.col("file"),
                F.lit(":"),
                F.col("line_no").cast("string"),
                F.lit(" ("),
                F.col("reason"),
                F.lit(")"),
            )
        ),
    )
    return parsed.select(
        F.coalesce(checked.cast("bigint"), F.col("id")).alias("id"), F.col("score")
    )


def parse_scores_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All score lines as ``id, score``; any malformed line fails the job when it is read."""
    return parse_scores(score_lines(spark, data_dir), on_error="fail")


def score_table_load(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge valid score lines into a score table keyed on ``(file, line_no)``.

    The table is partitioned by ``batch_day``; rows already present are kept, so loading the
    same lines again, or a re-delivered file later, leaves it unchanged. Invalid lines are
    appended to ``<table_dir>/quarantine``. Returns the table.
    """
    base = job_dir(spark, table_dir, "score_table")
    table_path, quarantine_path = f"{base}/scores", f"{base}/quarantine"
    lines = score_lines(spark, data_dir)
    incoming = valid_score_lines(lines)
    existing = _try_read(spark, table_path)
    if existing is not None:
        # batch_day follows from file; joining on it too lets the scan prune partitions.
        # It is null where a path names no day, and null days must match too.
        known = existing.select("batch_day", "file", "line_no").alias("known")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ("batch_day", "file", "line_no")]
        incoming = incoming.alias("new").join(known, same, "left_anti")
        incoming = materialize(incoming, "score-load-new")
    incoming.write.mode("append").partitionBy("batch_day").parquet(table_path)
    bad = invalid_score_lines(lines)
    old_bad = _try_read(spark, quarantine_path)
    if old_bad is not None:
        bad = materialize(bad.join(old_bad.select("file", "line_no"), ["file", "line_no"], "left_anti"), "score-load-bad")
    bad.write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(table_path).select(
        "file", "line_no", "id", "score", "team", "batch_day", "first_arrived"
    )


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # a missing table reads as "nothing loaded yet"
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


SCORE_TABLE_LOAD_SQL = f"""
WITH {SCORE_LINES_CTES_SQL}
SELECT file, line_no, id, score, team, batch_day, first_arrived FROM valid_score_lines
"""


def sort_scores_by_id(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All valid score lines ordered by id as a signed number, published as ``id score`` text.

    ``file, line_no`` break ties so that the range partitioner can split a heavy id over
    several tasks; ids never decrease across the output files.
    """
    out = job_dir(spark, out_dir, "sort_scores_by_id")
    order = ["id", "file", "line_no"]
    # Parse once: the range partitioner's sample, the published sort and the returned sort
    # all read the stored rows.
    rows = materialize(
        valid_score_lines(score_lines(spark, data_dir)).select("id", "score", "file", "line_no"),
        "valid-scores",
    )
    ordered = rows.repartitionByRange(n_line_parts(rows), *order).sortWithinPartitions(*order)
    write_delimited(ordered, f"{out}/scores", ["id", "score"])
    return ordered


SORT_SCORES_BY_ID_SQL = f"""
WITH {SCORE_LINES_CTES_SQL}
SELECT id, score, file, line_no FROM valid_score_lines ORDER BY id, file, line_no
"""


def team_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: valid lines, distinct ids, lowest, highest and mean score."""
    valid = valid_score_lines(score_lines(spark, data_dir))
    return valid.groupBy("team").agg(
        F.count("*").alias("n_lines"),
        F.countDistinct("id").alias("n_ids"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
    )


TEAM_SCORE_STATS_SQL = f"""
WITH {SCORE_LINES_CTES_SQL}
SELECT team, count(*) AS n_lines, count(DISTINCT id) AS n_ids, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score
FROM valid_score_lines GROUP BY team
"""


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per band ten points wide (``10 * floor(score / 10)``) and their share."""
    valid = valid_score_lines(score_lines(spark, data_dir))
    bands = valid.groupBy((F.floor(F.col("score") / 10) * 10).cast("bigint").alias("band")).agg(
        F.count("*").alias("n")
    )
    total = bands.select(F.sum("n")).scalar()
    return bands.select("band", "n", (F.col("n") / total).alias("share"))


SCORE_BANDS_SQL = f"""
WITH {SCORE_LINES_CTES_SQL},
bands AS (SELECT CAST(10 * floor(score / 10) AS BIGINT) AS band, count(*) AS n
          FROM valid_score_lines GROUP BY 1)
SELECT band, n, n / (SELECT sum(n) FROM bands) AS share FROM bands
"""


def top_active_ids(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` ids with the most valid lines; ties go to the smaller id."""
    valid = valid_score_lines(score_lines(spark, data_dir))
    per_id = valid.groupBy("id").agg(
        F.count("*").alias("n_lines"), F.avg("score").alias("mean_score")
    )
    top = per_id.orderBy(F.col("n_lines").desc(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("n_lines").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "n_lines", "mean_score")


TOP_ACTIVE_IDS_SQL = f"""
WITH {SCORE_LINES_CTES_SQL},
per_id AS (SELECT id, count(*) AS n_lines, avg(score) AS mean_score
           FROM valid_score_lines GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, id) AS INTEGER) AS rank, id, n_lines,
       mean_score
FROM per_id ORDER BY n_lines DESC, id LIMIT 10
"""


def team_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per team and batch day (the day in the file path, not the arrival)."""
    valid = valid_score_lines(score_lines(spark, data_dir))
    return valid.groupBy("batch_day", "team").agg(
        F.count("*").alias("n_lines"), F.avg("score").alias("mean_score")
    )


TEAM_DAY_MEAN_SQL = f"""
WITH {SCORE_LINES_CTES_SQL}
SELECT batch_day, team, count(*) AS n_lines, avg(score) AS mean_score
FROM valid_score_lines GROUP BY batch_day, team
"""


def team_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team with its mean score and dense rank, best mean first."""
    # Stored, as the ranking reads them twice.
    means = materialize(team_means(valid_score_lines(score_lines(spark, data_dir))), "team-means")
    return dense_rank_desc(means, "mean_score").select("team", "mean_score", "rank")


TEAM_RANK_SQL = f"""
WITH {SCORE_LINES_CTES_SQL},
means AS (SELECT team, avg(score) AS mean_score FROM valid_score_lines GROUP BY team)
SELECT team, mean_score, dense_rank() OVER (ORDER BY mean_score DESC) AS rank FROM means
"""


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: team, valid lines, best and mean score."""
    valid = valid_score_lines(score_lines(spark, data_dir))
    return valid.groupBy("id", "team").agg(
        F.count("*").alias("n_lines"),
        F.max("score").alias("best_score"),
        F.avg("score").alias("mean_score"),
    )


STUDENT_SUMMARY_SQL = f"""
WITH {SCORE_LINES_CTES_SQL}
SELECT id, team, count(*) AS n_lines, max(score) AS best_score, avg(score) AS mean_score
FROM valid_score_lines GROUP BY id, team
"""


def _file_stats(lines: DataFrame) -> DataFrame:
    """Per file: batch day, deliveries, first and last arrival, distinct and valid lines, rows."""
    _, _, valid = score_parts("line")
    parsed = lines.select("file", "line_no", "arrived", valid.cast("int").alias("valid"))
    per_line = copies_together(parsed, lines).groupBy("file", "line_no").agg(
        F.count("*").alias("rows"), F.max("valid").alias("valid")
    )
    by_lines = per_line.groupBy("file").agg(
        F.count("*").alias("n_lines"),
        F.sum("valid").alias("n_valid"),
        F.sum("rows").alias("n_rows"),
    )
    per_delivery = lines.groupBy("file", "arrived").agg(F.count("*").alias("rows"))
    by_delivery = per_delivery.groupBy("file").agg(
        F.count("*").alias("deliveries"),
        F.min("arrived").alias("first_arrived"),
        F.max("arrived").alias("last_arrived"),
    )
    return by_lines.join(by_delivery, "file").select(
        "file",
        batch_day_of("file").alias("batch_day"),
        "deliveries",
        "first_arrived",
        "last_arrived",
        "n_lines",
        F.col("n_valid").cast("bigint").alias("n_valid"),
        (F.col("n_lines") - F.col("n_valid")).cast("bigint").alias("n_invalid"),
        "n_rows",
    )


def file_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score file: batch day, deliveries, first and last arrival, line and row counts."""
    return _file_stats(score_lines(spark, data_dir))


FILE_LOAD_STATS_SQL = f"""
WITH {SCORE_LINES_CTES_SQL},
per_file AS (SELECT file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
                    sum(copies) AS n_rows
             FROM score_checked GROUP BY file),
deliveries AS (SELECT file, count(DISTINCT arrived) AS deliveries, min(arrived) AS first_arrived,
                      max(arrived) AS last_arrived
               FROM score_lines GROUP BY file)
SELECT p.file,
       TRY_CAST(regexp_extract(p.file, '(^|/)scores/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2) AS DATE)
           AS batch_day,
       d.deliveries, d.first_arrived, d.last_arrived, p.n_lines, p.n_valid,
       p.n_lines - p.n_valid AS n_invalid, CAST(p.n_rows AS BIGINT) AS n_rows
FROM per_file p JOIN deliveries d USING (file)
"""


def late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score files whose first arrival (UTC date) is after the batch day in their path."""
    lines = score_lines(spark, data_dir)
    arrivals = copies_together(lines.select("file", "line_no", "arrived"), lines)
    per_line = arrivals.groupBy("file", "line_no").agg(F.min("arrived").alias("first_arrived"))
    per_file = per_line.groupBy("file").agg(
        F.min("first_arrived").alias("first_arrived"), F.count("line_no").alias("n_lines")
    )
    with_day = per_file.select(
        "file",
        batch_day_of("file").alias("batch_day"),
        "first_arrived",
        "n_lines",
    ).withColumn(
        "days_late",
        F.datediff(F.to_date(F.col("first_arrived")), F.col("batch_day")).cast("int"),
    )
    return with_day.filter(F.col("days_late") >= 1).select(
        "file", "batch_day", "first_arrived", "days_late", "n_lines"
    )


LATE_BATCHES_SQL = r"""
WITH per_file AS (
    SELECT file, min(arrived) AS first_arrived, count(DISTINCT line_no) AS n_lines,
           TRY_CAST(regexp_extract(file, '(^|/)scores/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE)
               AS batch_day
    FROM score_lines GROUP BY file
)
SELECT file, batch_day, first_arrived,
       CAST(CAST(first_arrived AS DATE) - batch_day AS INTEGER) AS days_late, n_lines
FROM per_file WHERE CAST(first_arrived AS DATE) - batch_day >= 1
"""


def approx_team_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median score per team from mergeable quantile sketches."""
    valid = valid_score_lines(score_lines(spark, data_dir))
    return valid.groupBy("team").agg(
        F.count("*").alias("n"),
        F.percentile_approx("score", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of all valid scores from one merged quantile sketch."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    valid = valid_score_lines(score_lines(spark, data_dir))
    sketch = valid.agg(F.percentile_approx("score", qs, QUANTILE_ACCURACY).alias("values"))
    return sketch.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values")))
    ).select(F.col("col.q").alias("q"), F.col("col.values").alias("value"))


def approx_heavy_ids(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Ids that carry at least ``share`` of all valid lines, with their line counts.

    Counts come from a partial (map-side) aggregation, so a heavy id never lands whole in
    one task; the reported counts are exact, well within the allowed error.
    """
    valid = valid_score_lines(score_lines(spark, data_dir))
    per_id = valid.groupBy("id").agg(F.count("*").alias("est_lines"))
    total = per_id.select(F.sum("est_lines")).scalar()
    return per_id.filter(F.col("est_lines") >= F.lit(share) * total)


APPROX_HEAVY_IDS_SQL = f"""
WITH {SCORE_LINES_CTES_SQL},
per_id AS (SELECT id, count(*) AS est_lines FROM valid_score_lines GROUP BY id)
SELECT id, est_lines FROM per_id WHERE est_lines >= 0.01 * (SELECT sum(est_lines) FROM per_id)
"""


def approx_distinct_ids_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch day: exact valid lines and an approximate (HyperLogLog++) distinct id count."""
    valid = valid_score_lines(score_lines(spark, data_dir))
    return valid.groupBy("batch_day").agg(
        F.count("*").alias("n_lines"),
        F.approx_count_distinct("id", rsd=DISTINCT_RSD).alias("approx_ids"),
    )
