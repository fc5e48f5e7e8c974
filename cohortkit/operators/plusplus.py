"""Distributed k-means++ seeding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.keys import unit_hash
from cohortkit.functions.vectors import sq_dist_sql
from cohortkit.sources.storage import materialize

#: Draws between two updates of the stored distances.
DRAWS_PER_UPDATE = 8


def seed_plus_plus(points: DataFrame, wants: DataFrame, seed: int = 0) -> DataFrame:
    """``k`` points of each dataset, far apart: ``dataset, cluster_id, line_no, center``.

    ``points`` has ``dataset, line_no, features`` and ``wants`` ``dataset, k``, with at most as many ``k`` as
    points. The first point is drawn uniformly. Each next one is drawn with a probability proportional to
    its squared distance to the nearest point drawn before, or uniformly from those not yet drawn if all
    these distances are 0; clusters are numbered in draw order.

    A draw is one pass in which every point gets a waiting time, exponentially distributed with its weight
    as rate, and the shortest in a dataset wins: just the weighted draw, as a minimum that combines
    map-side. Times are hashes of ``seed``, the draw and the point, so the draw is the same however the
    points are partitioned. Each point's distance is stored, and updated after every few draws.
    """
    state = points.select(
        "dataset", "line_no", "features", F.lit(None).cast("double").alias("dist"), F.lit(False).alias("drawn")
    )
    picks: list[DataFrame] = []
    stored = 0  # draws that the state knows about
    for draw in range(wants.agg(F.coalesce(F.max("k"), F.lit(0))).first()[0]):
        rows = _with_seeds(state, picks[stored:])
        if len(picks) - stored == DRAWS_PER_UPDATE:
            state = rows = materialize(rows, "seed-distances")
            stored = len(picks)
        wait = -F.log1p(-unit_hash(F.lit(draw), "dataset", "line_no", seed=seed))
        weight = F.coalesce("dist", F.lit(1.0))  # before the first draw all weigh the same
        turn = F.struct(
            (weight == 0).alias("last"),
            F.when(weight == 0, wait).otherwise(wait / F.when(weight > 0, weight)).alias("wait"),
            "line_no",
            "features",
        )
        waiting = rows.where("not drawn").join(wants.where(F.col("k") > draw).select("dataset"), "dataset", "left_semi")
        first = waiting.groupBy("dataset").agg(F.min(turn).alias("first"))
        pick = first.select(
            "dataset", F.lit(draw).alias("cluster_id"), "first.line_no", F.col("first.features").alias("center")
        )
        picks.append(materialize(pick, "seeds"))
    if not picks:
        return points.select("dataset", F.lit(0).alias("cluster_id"), "line_no", F.col("features").alias("center")).limit(0)
    return reduce(DataFrame.unionByName, picks)


def _with_seeds(state: DataFrame, picks: list[DataFrame]) -> DataFrame:
    """``state`` with distances and marks that take in the points of ``picks``."""
    if not picks:
        return state
    seeds = reduce(DataFrame.unionByName, picks).groupBy("dataset").agg(
        F.collect_list(F.struct("line_no", "center")).alias("seeds")
    )
    nearest = F.expr(f"array_min(transform(seeds, s -> {sq_dist_sql('features', 's.center')}))")
    return state.join(seeds, "dataset", "left").select(
        "dataset",
        "line_no",
        "features",
        F.least("dist", nearest).alias("dist"),
        (F.col("drawn") | F.coalesce(F.expr("exists(seeds, s -> s.line_no = line_no)"), F.lit(False))).alias("drawn"),
    )
