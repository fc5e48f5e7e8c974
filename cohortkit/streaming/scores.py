"""Streaming and incremental jobs over arriving score lines."""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.keys import team_of
from cohortkit.operators.parsing import copies_together, score_parts
from cohortkit.plans.common import SCORE_LINES_CTES_SQL, job_dir
from cohortkit.sources.storage import materialize
from cohortkit.sources.tables import SCORE_LINES, score_lines
from cohortkit.streaming.common import BatchLog, UpdateLog, drain, stream_table

# Deliveries (distinct arrival times) merged per committed step of the incremental job, at least.
DELIVERIES_PER_STEP = 8
# A long backlog is merged in about this many steps, each of which has a fixed cost.
STEPS_PER_BACKLOG = 8
# Parts of each table of counted lines, and consecutive lines of a file that share one.
SEEN_BUCKETS, BUCKET_LINES = 64, 100_000


def _streamed_lines(spark: SparkSession, data_dir: str, out: str, *wanted: Column) -> DataFrame:
    """Stream score lines and return a row per line: ``wanted``, beside its first arrival.

    ``wanted`` are aggregates of ``line``, ``copies`` and ``valid`` (1 for a readable line) under the same names, so
    that they also merge their own results. Each micro-batch adds a row for each of its lines to a log. The log
    is all that a restarted stream has to know of earlier lines, so no line has to stay in memory.
    """
    stream = stream_table(spark, data_dir, SCORE_LINES)
    _, _, valid = score_parts("line")
    rows = stream.select(
        "file", "line_no", "line", F.col("arrived").alias("first_arrived"),
        F.lit(1).cast("bigint").alias("copies"), valid.cast("int").alias("valid"),
    )

    def merged(lines: DataFrame) -> DataFrame:
        return copies_together(lines, lines).groupBy("file", "line_no").agg(
            F.min("first_arrived").alias("first_arrived"), *wanted
        )

    log = BatchLog(f"{out}/lines")
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: log.write(merged(batch), batch_id))
    drain(writer, f"{out}/checkpoints/lines")
    batches = log.batches(spark)
    if len(batches) == 1:
        return batches[0]
    return merged(reduce(DataFrame.unionByName, batches) if batches else spark.createDataFrame([], rows.schema))


def score_line_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exactly one row per line of each score file from the at-least-once stream of lines.

    Returns ``file, line_no, line, first_arrived, copies``. The lines seen so far are
    kept in a log, in which every micro-batch counts once, so a restarted stream counts no row twice.
    """
    out = job_dir(spark, out_dir, "score_line_dedup")
    lines = _streamed_lines(spark, data_dir, out, F.min("line").alias("line"), F.sum("copies").alias("copies"))
    return lines.select("file", "line_no", "line", "first_arrived", "copies")


SCORE_LINE_DEDUP_SQL = """
SELECT file, line_no, min(line) AS line, min(arrived) AS first_arrived, count(*) AS copies
FROM score_lines GROUP BY file, line_no
"""


def team_mean_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Team means maintained while score lines stream in; re-delivered lines count once.

    Each micro-batch emits the teams it changed; returns the current ``team, n, mean_score``.
    """
    out = job_dir(spark, out_dir, "team_mean_stream")
    stream = stream_table(spark, data_dir, SCORE_LINES)
    id_value, score_value, valid = score_parts("line")
    once = stream.filter(valid).select(
        "file", "line_no", id_value.alias("id"), score_value.alias("score")
    ).dropDuplicates(["file", "line_no"])
    teams = once.groupBy(team_of("id").alias("team")).agg(
        F.count("*").alias("n"), F.sum("score").alias("total")
    )
    log = UpdateLog(f"{out}/teams")
    drain(teams.writeStream.outputMode("update").foreachBatch(log.write), f"{out}/checkpoints/teams")
    current = log.current(spark, ["team"], "team bigint, n bigint, total double")
    return current.select("team", "n", (F.col("total") / F.col("n")).alias("mean_score"))


TEAM_MEAN_STREAM_SQL = f"""
WITH {SCORE_LINES_CTES_SQL}
SELECT team, count(*) AS n, avg(score) AS mean_score FROM valid_score_lines GROUP BY team
"""


def arrival_hour_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, new lines and new valid lines landing in each UTC hour of the score stream.

    A line is new in the hour of its earliest arrival. Late files count in the hour they
    arrive; nothing is dropped for lateness.
    """
    out = job_dir(spark, out_dir, "arrival_hour_counts")
    stream = stream_table(spark, data_dir, SCORE_LINES)
    hours = stream.groupBy(F.window("arrived", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("n_rows")
    )
    hour_log = UpdateLog(f"{out}/hours")
    drain(hours.writeStream.outputMode("update").foreachBatch(hour_log.write), f"{out}/checkpoints/hours")
    lines = _streamed_lines(spark, data_dir, out, F.max("valid").alias("valid"))
    new = lines.groupBy(F.window("first_arrived", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("n_new"), F.sum("valid").cast("bigint").alias("n_new_valid")
    )
    rows = hour_log.current(spark, ["window_start"], "window_start timestamp, n_rows bigint")
    return rows.join(new, "window_start", "left").fillna(0, subset=["n_new", "n_new_valid"]).select(
        "window_start", "n_rows", "n_new", "n_new_valid"
    )


ARRIVAL_HOUR_COUNTS_SQL = f"""
WITH {SCORE_LINES_CTES_SQL},
hours AS (SELECT date_trunc('hour', arrived) AS window_start, count(*) AS n_rows
          FROM score_lines GROUP BY 1),
new AS (SELECT date_trunc('hour', first_arrived) AS window_start, count(*) AS n_new,
               count(*) FILTER (WHERE reason IS NULL) AS n_new_valid
        FROM score_checked GROUP BY 1)
SELECT h.window_start, h.n_rows, coalesce(n.n_new, 0) AS n_new, coalesce(n.n_new_valid, 0) AS n_new_valid
FROM hours h LEFT JOIN new n USING (window_start)
"""


def team_mean_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries_per_step: int | None = None,
) -> DataFrame:
    """Keep a team-mean table current by merging landed deliveries in arrival order.

    Each step takes the next ``deliveries_per_step`` distinct arrival times, by default
    ``DELIVERIES_PER_STEP`` or, if more are waiting, an even share of the backlog. It counts the valid
    lines not counted before (a re-delivered line is recognised by ``(file, line_no)``),
    merges the per-team sums into the team table, and then commits the step. A step writes its
    counted lines, its team table and the lines it can't read (``quarantine``) to a folder of its
    own, which only the commit makes count: a restart goes on after the last committed step, with
    any ``deliveries_per_step``. Counted lines are kept by hash buckets in a few tables that are merged as they
    grow, and a step reads only the buckets that its own lines fall in. Returns ``team, n, mean_score, last_arrived``.
    """
    base = job_dir(spark, out_dir, "team_mean_incremental")
    lines = score_lines(spark, data_dir)
    steps = _committed_steps(spark, base)
    waiting = lines.filter(F.col("arrived") > F.lit(steps[-1]["cutoff"])) if steps else lines
    parsed = materialize(_parsed(waiting), "parsed-scores")
    times = materialize(parsed.select("arrived").distinct(), "arrival-times")
    per_step = deliveries_per_step or max(DELIVERIES_PER_STEP, math.ceil(times.count() / STEPS_PER_BACKLOG))
    while True:
        pending, later = parsed, times
        if steps:
            pending = parsed.filter(F.col("arrived_us") > _microseconds(F.lit(steps[-1]["cutoff"])))
            later = times.filter(F.col("arrived") > F.lit(steps[-1]["cutoff"]))
        upto = later.orderBy("arrived").limit(per_step).agg(F.max("arrived").alias("upto")).first()["upto"]
        if upto is None:
            break
        folder = f"{base}/steps/{uuid.uuid4().hex}"
        _count_step(spark, pending.filter(F.col("arrived_us") <= _microseconds(F.lit(upto))), steps, folder)
        seen = _merge_seen(spark, [*(steps[-1]["seen"] if steps else []), (0, f"{folder}/counted")], folder)
        commit = spark.createDataFrame([(len(steps) + 1, upto, folder, seen)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{base}/commits")
        steps = _committed_steps(spark, base)
    if not steps:
        return spark.createDataFrame([], "team bigint, n bigint, mean_score double, last_arrived timestamp")
    state = spark.read.parquet(f"{steps[-1]['folder']}/teams")
    return state.select("team", "n", (F.col("total") / F.col("n")).alias("mean_score"), "last_arrived")


COMMIT_SCHEMA = "step int, cutoff timestamp, folder string, seen array<struct<level int, path string>>"


SEEN_SCHEMA = "file string, line_no bigint, bucket int"


def _bucket() -> Column:
    """The bucket of a line; a long file is spread over several."""
    part = F.floor(F.col("line_no") / BUCKET_LINES)
    return F.pmod(F.xxhash64("file", part), F.lit(SEEN_BUCKETS)).cast("int")


def _merge_seen(spark: SparkSession, tables: list[tuple[int, str]], folder: str) -> list[tuple[int, str]]:
    """Merge the newest tables of counted lines while the last two have the same level.

    A table of level n holds 2^n steps. So there are few tables after any number of steps, and each line is
    written again only as often as its table doubles.
    """
    level, merged = tables[-1][0], 1
    while merged < len(tables) and tables[-merged - 1][0] == level:
        level, merged = level + 1, merged + 1
    if merged == 1:
        return tables
    lines = reduce(DataFrame.unionByName, [spark.read.schema(SEEN_SCHEMA).parquet(path) for _, path in tables[-merged:]])
    _write_buckets(lines, f"{folder}/seen")
    return [*tables[:-merged], (level, f"{folder}/seen")]


def _write_buckets(lines: DataFrame, path: str) -> None:
    lines.withColumn("bucket", _bucket()).repartition("bucket").write.partitionBy("bucket").parquet(path)


def _microseconds(time: Column) -> Column:
    return F.unix_micros(time.cast("timestamp"))


def _parsed(lines: DataFrame) -> DataFrame:
    """``lines`` with ``valid``, and ``id`` and ``score`` where they can be read; only the others keep their text.

    ``arrived_us`` is the time of arrival as a whole number. Parquet can filter by it, so that a step skips most lines of
    other steps where lines are stored in order of arrival. It can't by all kinds of timestamps.
    """
    id_value, score_value, valid = score_parts("line")
    return lines.withColumn("valid", F.coalesce(valid, F.lit(False))).select(
        "file", "line_no", "arrived", _microseconds(F.col("arrived")).alias("arrived_us"), "valid",
        F.when(~F.col("valid"), F.col("line")).alias("line"),
        F.when(F.col("valid"), id_value).alias("id"), F.when(F.col("valid"), score_value).alias("score"),
    )


def _count_step(spark: SparkSession, batch: DataFrame, steps: list[Row], folder: str) -> None:
    """Write the quarantine, newly counted lines and team table of one step's parsed lines under ``folder``."""
    bad = batch.filter(~F.col("valid")).select("file", "line_no", "line", "arrived")
    bad.dropDuplicates(["file", "line_no"]).write.parquet(f"{folder}/quarantine")
    parsed = batch.filter("valid").select("file", "line_no", "arrived", "id", "score")
    new = parsed.groupBy("file", "line_no").agg(
        F.min("id").alias("id"), F.min("score").alias("score"), F.min("arrived").alias("arrived")
    )
    if steps:
        own = [row["bucket"] for row in parsed.select(_bucket().alias("bucket")).distinct().collect()]
        seen = [spark.read.schema(SEEN_SCHEMA).parquet(table["path"]) for table in steps[-1]["seen"]]
        counted = reduce(DataFrame.unionByName, seen).filter(F.col("bucket").isin(own))
        new = new.join(counted.select("file", "line_no"), ["file", "line_no"], "left_anti")
    _write_buckets(new, f"{folder}/counted")
    sums = spark.read.schema(new.schema).parquet(f"{folder}/counted").select(
        team_of("id").alias("team"), F.lit(1).cast("bigint").alias("n"), F.col("score").alias("total"),
        F.col("arrived").alias("last_arrived"),
    )
    if steps:
        sums = sums.unionByName(spark.read.parquet(f"{steps[-1]['folder']}/teams"))
    sums.groupBy("team").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("last_arrived").alias("last_arrived")
    ).write.parquet(f"{folder}/teams")


def _committed_steps(spark: SparkSession, base: str) -> list[Row]:
    try:
        return sorted(spark.read.parquet(f"{base}/commits").collect())
    except AnalysisException as exc:  # nothing committed yet
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


TEAM_MEAN_INCREMENTAL_SQL = f"""
WITH {SCORE_LINES_CTES_SQL}
SELECT team, count(*) AS n, avg(score) AS mean_score, max(first_arrived) AS last_arrived
FROM valid_score_lines GROUP BY team
"""
