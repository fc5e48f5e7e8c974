"""Team means that don't depend on which days a team was scored on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.parsing import valid_score_lines
from cohortkit.sources.storage import materialize
from cohortkit.sources.tables import LineTables, score_lines


def team_mean_adjusted(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    """Team means freed from the effect of easy and hard batch days.

    Every score is taken as its team's adjusted mean plus the effect of its day; means and effects are those
    with the least squared error over all valid lines. Returns ``team, n, mean_score, adjusted_mean, block``.
    Teams are comparable within a block: those linked by common days, directly or through other teams; it is
    named by its lowest team, and its day effects average 0 over its lines. Lines without a day in their
    path share one day.

    Given the day effects, a team's adjusted mean follows from its own lines. That leaves one equation per
    day, whose coefficients every task sums over its teams. So only a table of days by days, a few thousand
    squared after ten years, reaches the driver.
    """
    valid = valid_score_lines(score_lines(spark, data_dir))
    cells = materialize(
        valid.groupBy("team", F.coalesce(F.col("batch_day").cast("string"), F.lit("")).alias("day")).agg(
            F.count("*").cast("double").alias("n"), F.sum("score").alias("total")
        ),
        "team-days",
    )
    days = cells.select("day").distinct().select("day", (F.row_number().over(Window.orderBy("day")) - 1).alias("i"))
    days = materialize(days, "days")
    numbered = cells.join(F.broadcast(days), "day")
    n_days = days.count()
    effects = spark.createDataFrame(_day_effects(numbered, n_days), "i int, effect double, block_day int")
    parts = numbered.join(F.broadcast(effects), "i").groupBy("team").agg(
        F.sum("n").cast("long").alias("n"),
        (F.sum("total") / F.sum("n")).alias("mean_score"),
        ((F.sum("total") - F.sum(F.col("n") * F.col("effect"))) / F.sum("n")).alias("adjusted_mean"),
        F.min("block_day").alias("block_day"),
    )
    parts = materialize(parts, "adjusted-means")
    blocks = parts.groupBy("block_day").agg(F.min("team").alias("block"))
    return parts.join(F.broadcast(blocks), "block_day").select("team", "n", "mean_score", "adjusted_mean", "block")


def _day_effects(cells: DataFrame, n_days: int) -> list[tuple[int, float, int]]:
    """Effect of every day, and the first day of its block."""

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over a task's teams: what days have in common, and each day's scores against team means."""
        shared, right = np.zeros((n_days, n_days)), np.zeros(n_days)
        for batch in batches:
            sizes = np.asarray(batch.column("days").value_lengths())
            days = batch.column("days").flatten()
            i, n, total = (np.asarray(days.field(name)) for name in ("i", "n", "total"))
            for start in range(0, len(sizes), 1000):
                before, stop = sizes[:start].sum(), sizes[: start + 1000].sum()
                some, team = slice(before, stop), np.repeat(np.arange(len(sizes[start : start + 1000])), sizes[start : start + 1000])
                lines = np.zeros((team[-1] + 1, n_days))
                lines[team, i[some]] = n[some]
                counts = lines.sum(axis=1)
                means = np.bincount(team, total[some]) / counts
                shared += np.diag(lines.sum(axis=0)) - (lines / counts[:, None]).T @ lines
                right += np.bincount(i[some], total[some], n_days) - means @ lines
        row, column = np.nonzero(shared)
        yield pa.RecordBatch.from_pydict({"i": row.astype(np.int32), "j": column.astype(np.int32), "value": shared[row, column]})
        yield pa.RecordBatch.from_pydict(
            {"i": np.arange(n_days, dtype=np.int32), "j": np.full(n_days, -1, np.int32), "value": right}
        )

    teams = cells.groupBy("team").agg(F.collect_list(F.struct("i", "n", "total")).alias("days")).select("days")
    sums = teams.mapInArrow(equations, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = sums.toPandas()
    shared, right = np.zeros((n_days, n_days)), np.zeros(n_days)
    for i, j, value in found.itertuples(index=False):
        if j < 0:
            right[i] = value
        else:
            shared[i, j] = value
    lines = np.zeros(n_days)
    for row in cells.groupBy("i").agg(F.sum("n").alias("n")).collect():
        lines[row["i"]] = row["n"]
    return [row for block in _linked(shared) for row in _solve(block, shared, right, lines)]


def _linked(shared: np.ndarray) -> list[np.ndarray]:
    """Days grouped by common teams, directly or through other days."""
    left, blocks = set(range(len(shared))), []
    while left:
        block, new = set(), {min(left)}
        while new:
            block |= new
            new = set(np.flatnonzero((shared[sorted(new)] != 0).any(axis=0)).tolist()) - block
        left -= block
        blocks.append(np.array(sorted(block)))
    return blocks


def _solve(block: np.ndarray, shared: np.ndarray, right: np.ndarray, lines: np.ndarray) -> list[tuple[int, float, int]]:
    """The block's day effects, which average 0 over its lines."""
    some = shared[np.ix_(block, block)]
    # Effects are only known up to a constant, which the added term sets.
    share = lines[block] / lines[block].sum()
    effects = np.linalg.solve(some + max(some.trace(), 1.0) * np.outer(share, share), right[block])
    return [(int(day), float(effect), int(block[0])) for day, effect in zip(block, effects)]
