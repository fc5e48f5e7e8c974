"""Scoring operators: random scores per row, team keys, and means per team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.keys import TEAM_ORIGIN, TEAM_SIZE, bucket_of, keyed_int, uniform_int


def random_score(
    df: DataFrame,
    low: int = 0,
    high: int = 100,
    seed: int | None = None,
    key: str | None = None,
    name: str = "score",
) -> DataFrame:
    """Add a uniform integer score in ``low..high`` (both ends inclusive).

    Without ``key`` every row draws independently, so repeated ids draw separately. With
    ``key`` the score is a hash of ``(seed, key)``: equal keys agree and reruns repeat,
    however the input is partitioned.
    """
    if key is None:
        return df.withColumn(name, uniform_int(low, high, seed))
    return df.withColumn(name, keyed_int(key, low, high, seed if seed is not None else 0))


def bucket_ids(
    df: DataFrame, id_col: str, size: int = TEAM_SIZE, origin: int = TEAM_ORIGIN, name: str = "team"
) -> DataFrame:
    """Add ``(id - origin) / size`` truncated toward zero: the team of ``size`` consecutive ids."""
    return df.withColumn(name, bucket_of(id_col, size, origin))


def bucket_mean(
    df: DataFrame,
    id_col: str,
    value_col: str,
    size: int = TEAM_SIZE,
    origin: int = TEAM_ORIGIN,
) -> DataFrame:
    """Mean of ``value_col`` per team: the sum over the rows present, not over ``size``.

    Partial sums are combined map-side, so a team holding a large share of the rows is never
    gathered into one task.
    """
    teams = bucket_ids(df, id_col, size, origin)
    return teams.groupBy("team").agg(
        F.count("*").alias("n"), F.avg(value_col).alias("mean_score")
    )
