"""Lloyd's k-means over many independent runs at once.

A *run* is one clustering: a ``run`` id, the ``dataset`` whose points it clusters, and its
centers (``cluster_id`` 0..k-1). Every round of every active run is one pass over the points,
which stay where they are: each task gets the centers by broadcast, finds every point's nearest
center (least squared distance, ties to the lowest cluster_id), and returns one partial sum per
cluster. Points are packed into cells first (:mod:`cohortkit.operators.cells`), and only those in
cells between several centers are compared one by one. Only those sums cross a shuffle. A center with no points keeps its position. A run stops
after the first round in which no center moved by more than ``tol`` (that round counts) or after
``max_iter`` rounds.

Runs of every size take these rounds. Sums of doubles depend on the order in which partitions
merge, so a cluster whose members are those of the round before keeps its center bit for bit, and
a run stops after the same round however its points are split.

Rounds are committed to the run folder at intervals of time, so a stopped job resumes after its last
committed round, and a lost executor repeats part of one round.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.keys import unit_hash
from cohortkit.functions.vectors import moved_sql, nearest
from cohortkit.operators.cells import add_nearest, pack
from cohortkit.sources.storage import fresh_path, materialize

# Center coordinates (summed over runs) shipped to every task by broadcast at a time.
MAX_BROADCAST_COORDS = 4_000_000
# Bytes of packed coordinates in a task; Python gets all tiles of a task at once.
TASK_BYTES = 32_000_000
# A stopped job repeats at most this many seconds of rounds, and the one it was in.
SECONDS_PER_COMMIT = 30.0
# Center coordinates of uncommitted rounds that the driver holds before it commits them early.
MAX_PENDING_COORDS = 1_000_000


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores, evenly.

    Iterative jobs pass over the same points many times, so one even shuffle up front pays
    for itself when the input arrives in fewer, larger splits.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# --------------------------------------------------------------------------- seeding


def first_k_per_group(
    rows: DataFrame,
    wants: DataFrame,
    order: str,
    initial_bound: F.Column,
    grow: float = 4.0,
    max_passes: int = 64,
) -> DataFrame:
    """The ``k`` rows with the smallest ``order`` in each group, numbered 0..k-1 as ``rank``.

    ``rows`` has ``dataset``, ``line_no`` (which breaks ties) and ``order``; ``wants`` has one row per
    dataset with ``k`` and ``n`` (its row count, at least ``k``). Instead of sorting a whole
    dataset in one task, each pass keeps the rows whose ``order`` is at most a per-dataset
    bound (a narrow filter) and ranks only those; datasets that got fewer than ``k`` rows
    grow their bound and try again. ``initial_bound`` is an expression over ``k`` and ``n``.
    """
    pending = wants.select("dataset", "k", "n", initial_bound.alias("bound"))
    found: list[DataFrame] = []
    for _ in range(max_passes):
        # One row per dataset; adaptive execution broadcasts it after measuring its size.
        cand = rows.join(pending.select("dataset", "k", "bound"), "dataset").filter(
            F.col(order) <= F.col("bound")
        )
        cand = materialize(cand.drop("bound"), "first-k-candidates")
        have = cand.groupBy("dataset").agg(F.count("*").alias("got"))
        status = pending.join(have, "dataset", "left").fillna(0, subset=["got"])
        done = status.filter((F.col("got") >= F.col("k")) | (F.col("got") >= F.col("n")))
        w = Window.partitionBy("dataset").orderBy(order, "line_no")
        ranked = cand.join(done.select("dataset"), "dataset", "left_semi").withColumn(
            "rank", (F.row_number().over(w) - 1).cast("int")
        )
        found.append(ranked.filter(F.col("rank") < F.col("k")).drop("k"))
        pending = materialize(
            status.filter((F.col("got") < F.col("k")) & (F.col("got") < F.col("n"))).select(
                "dataset", "k", "n", (F.col("bound") * grow + 1).alias("bound")
            ),
            "first-k-pending",
        )
        if pending.count() == 0:
            break
    else:
        raise RuntimeError("first_k_per_group did not settle; bounds grow too slowly")
    out = found[0]
    for extra in found[1:]:
        out = out.unionByName(extra)
    return out


def seed_first_k(points: DataFrame, wants: DataFrame) -> DataFrame:
    """The first ``k`` valid points of each dataset by line_no: ``dataset, cluster_id, line_no, center``."""
    bound = (F.col("k") * 2 + 16).cast("double")
    picked = first_k_per_group(points.select("dataset", "line_no", "features"), wants, "line_no", bound)
    return picked.select(
        "dataset", F.col("rank").alias("cluster_id"), "line_no", F.col("features").alias("center")
    )


def random_k(points: DataFrame, wants: DataFrame, seed: int = 0) -> DataFrame:
    """The ``k`` points of each dataset with the smallest pseudo-random draw ``u``, ranked by it."""
    keyed = points.select(
        "dataset", "line_no", "features", unit_hash("dataset", "line_no", seed=seed).alias("u")
    )
    bound = F.least(F.lit(1.0), (F.col("k") * 2 + 16) / F.col("n"))
    return first_k_per_group(keyed, wants, "u", bound, grow=2.0)


def seed_random_k(points: DataFrame, wants: DataFrame, seed: int = 0) -> DataFrame:
    """``k`` distinct valid points per dataset, drawn uniformly without replacement.

    Each point gets a reproducible pseudo-random key from ``(seed, dataset, line_no)``; the
    ``k`` smallest keys are the draw, in draw order. Every k-subset is equally likely, and the
    draw does not depend on how the input is split.
    """
    return random_k(points, wants, seed).select(
        "dataset", F.col("rank").alias("cluster_id"), "line_no", F.col("features").alias("center")
    )


# --------------------------------------------------------------------------- one round


def center_arrays(centers: DataFrame) -> DataFrame:
    """One row per run: ``run, dataset, centers`` (array of struct<cluster_id, center>)."""
    return centers.groupBy("run", "dataset").agg(
        F.array_sort(F.collect_list(F.struct("cluster_id", "center"))).alias("centers")
    )


def attach_centers(points: DataFrame, arrays: DataFrame, n_coords: int) -> DataFrame:
    """Pair every point with the center array (``run, dataset, centers``) of each run over its dataset.

    The arrays are broadcast when their total size (``n_coords`` coordinates) is within
    ``MAX_BROADCAST_COORDS``. Beyond that both sides are salted, so that a dataset holding
    most of the points still spreads over many tasks.
    """
    arrays = arrays.select("run", "dataset", "centers")
    if n_coords <= MAX_BROADCAST_COORDS:
        return points.join(F.broadcast(arrays), "dataset")
    spark = points.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted_points = points.withColumn(
        "_salt", F.pmod(F.xxhash64("dataset", "line_no"), F.lit(salts))
    )
    salted_arrays = arrays.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_points.join(salted_arrays, ["dataset", "_salt"]).drop("_salt")


def assign(points: DataFrame, centers: DataFrame, n_coords: int) -> DataFrame:
    """Nearest center per (run, point): ``run, dataset, line_no, cluster_id, sq_dist, features``."""
    paired = attach_centers(points, center_arrays(centers), n_coords)
    best = nearest("features", "centers")
    return paired.select(
        "run",
        "dataset",
        "line_no",
        best["cluster_id"].alias("cluster_id"),
        best["sq_dist"].alias("sq_dist"),
        "features",
    )


def cluster_means(assigned: DataFrame) -> DataFrame:
    """Coordinate-wise mean of the points assigned to each cluster: ``run, cluster_id, center, n``.

    ``assigned`` has ``run, cluster_id, features``. Works for any dimension; partial sums per
    coordinate are combined map-side.
    """
    per_coord = assigned.select("run", "cluster_id", F.posexplode("features").alias("i", "v"))
    sums = per_coord.groupBy("run", "cluster_id", "i").agg(F.sum("v").alias("s"), F.count("*").alias("n"))
    return sums.groupBy("run", "cluster_id").agg(
        F.expr("transform(array_sort(collect_list(struct(i, s / n AS m))), x -> x.m)").alias("center"),
        F.max("n").alias("n"),
    )


def center_changes(old: DataFrame, means: DataFrame, tol: float = 0.0) -> DataFrame:
    """New position of every old center and whether it moved by more than ``tol``.

    ``old`` has ``run, cluster_id, center``; ``means`` is ``cluster_means`` output. A center
    without points keeps its position, with ``n = 0`` and ``changed = false``.
    """
    joined = old.alias("o").join(means.alias("m"), ["run", "cluster_id"], "left")
    n = F.coalesce(F.col("m.n"), F.lit(0)).cast("bigint")
    new = F.coalesce(F.col("m.center"), F.col("o.center"))
    moved = F.expr(moved_sql("new_center", "old_center", tol))
    return joined.select(
        "run", "cluster_id", new.alias("new_center"), F.col("o.center").alias("old_center"), n.alias("n")
    ).select(
        "run", "cluster_id", F.col("new_center").alias("center"), "n", ((F.col("n") > 0) & moved).alias("changed")
    )


def any_changed(changes: DataFrame) -> DataFrame:
    """Per run, whether any center moved: false means the run has converged."""
    return changes.groupBy("run").agg(F.bool_or("changed").alias("any_changed"))


# --------------------------------------------------------------------------- the loop

STATE_SCHEMA = (
    "run string, dataset string, round int, cluster_id int, center array<double>, n bigint, "
    "members bigint, changed boolean, done boolean, converged boolean"
)


class KMeansRuns:
    """Committed rounds of a set of k-means runs under one folder.

    A round has one row per cluster of every run still active in it (``STATE_SCHEMA``). A commit
    names a table that holds some consecutive rounds of one block of runs; a table that no commit
    names, left by a stopped job, is never read. Block -1 holds round 0, the seeds of all runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def commits(self) -> list[Row]:
        """``block, round, path`` of every commit, oldest first; ``round`` is its last round."""
        try:
            return sorted(self.spark.read.parquet(f"{self.folder}/commits").collect())
        except AnalysisException as exc:  # no commit yet
            if exc.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def commit(self, block: int, last_round: int, states: DataFrame) -> None:
        path = f"{self.folder}/rounds/{uuid.uuid4().hex}"
        states.write.parquet(path)
        marker = self.spark.createDataFrame(
            [(block, last_round, path)], "block int, round int, path string"
        )
        marker.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")

    def last(self, block: int) -> DataFrame | None:
        """The last committed round of a block of runs."""
        found = [c for c in self.commits() if c["block"] == block]
        if not found:
            return None
        table = self.spark.read.schema(STATE_SCHEMA).parquet(found[-1]["path"])
        return table.filter(F.col("round") == found[-1]["round"])

    def _states(self) -> DataFrame:
        return self.spark.read.schema(STATE_SCHEMA).parquet(*[c["path"] for c in self.commits()])

    def rounds(self) -> DataFrame:
        """Every round, the seeds included: ``run, dataset, round, cluster_id, center, n, changed``."""
        return self._states().select("run", "dataset", "round", "cluster_id", "center", "n", "changed")

    def final(self) -> DataFrame:
        """Each run's last round, with its number as ``iterations``."""
        return self._states().filter("done").select(
            "run", "dataset", "cluster_id", "center", "n", F.col("round").alias("iterations"), "converged"
        )


class _Run:
    """The current centers of one active run, on the driver."""

    def __init__(self, rows: list[Row]):
        rows = sorted(rows, key=lambda r: r["cluster_id"])
        self.run, self.dataset = rows[0]["run"], rows[0]["dataset"]
        self.ids = [r["cluster_id"] for r in rows]
        self.centers = np.array([r["center"] for r in rows], dtype="float64")
        # Before the first round no cluster has members; -1 equals no count.
        self.n = np.array([-1 if r["n"] is None else r["n"] for r in rows], dtype="int64")
        self.members = np.array([r["members"] or 0 for r in rows], dtype="int64")

    def advance(self, sums: dict[int, Row], round_no: int, tol: float, max_iter: int) -> tuple[list[tuple], bool]:
        """Move the centers by the round's sums; returns the round's state rows and whether it was the last."""
        n, members = np.zeros_like(self.n), np.zeros_like(self.members)
        new = self.centers.copy()
        for i, row in sums.items():
            n[i], members[i] = row["n"], row["members"]
            if (n[i], members[i]) != (self.n[i], self.members[i]):
                new[i] = [row[f"s{d}"] / row["n"] for d in range(new.shape[1])]
        changed = (np.abs(new - self.centers) > tol).any(axis=1)
        self.centers, self.n, self.members = new, n, members
        converged = not changed.any()
        done = bool(converged or round_no >= max_iter)
        rows = [
            (self.run, self.dataset, round_no, self.ids[i], new[i].tolist(), int(n[i]), int(members[i]),
             bool(changed[i]), done, bool(converged))
            for i in range(len(self.ids))
        ]
        return rows, done


def _partial_sums(models, max_dim: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's share of one round: per run and center, the count and sums of its nearest points.

    ``models`` is a broadcast of ``{dataset: [(run number, centers)]}``.
    """

    def sums_of(batches):
        totals = {}
        for batch in batches:
            for at in range(batch.num_rows):
                tile = batch.slice(at, 1).to_pylist()[0]
                for run, centers in models.value.get(tile["dataset"], []):
                    if run not in totals:
                        totals[run] = np.zeros((len(centers), 2), dtype="int64"), np.zeros(centers.shape)
                    add_nearest(tile, centers, *totals[run])
        for run, (tallies, sums) in totals.items():
            k, dim = sums.shape
            columns = {"run": np.full(k, run, dtype="int32"), "i": np.arange(k, dtype="int32"),
                       "n": tallies[:, 0], "members": tallies[:, 1]}
            for i in range(max_dim):
                columns[f"s{i}"] = sums[:, i] if i < dim else np.zeros(k)
            yield pa.RecordBatch.from_pydict(columns)

    return sums_of


def lloyd(
    points: DataFrame,
    seeds: DataFrame,
    tol: float = 0.0,
    max_iter: int = 100,
    folder: str | None = None,
    seconds_per_commit: float = SECONDS_PER_COMMIT,
) -> KMeansRuns:
    """Run every run of ``seeds`` (``run, dataset, cluster_id, center``) to convergence.

    ``points`` has ``dataset, line_no, features``. Runs advance together in blocks whose centers
    stay near ``MAX_BROADCAST_COORDS`` coordinates, one pass over the points per round; the centers
    of one run have to fit into a task. Rounds are committed under ``folder``; when it already
    holds committed rounds, ``seeds`` are not read again and the unfinished runs go on after them.
    """
    spark = points.sparkSession
    runs = KMeansRuns(spark, folder or fresh_path(spark, "kmeans"))
    if not runs.commits():
        nothing = {"round": "0", "n": "cast(null as bigint)", "members": "cast(null as bigint)",
                   "changed": "cast(null as boolean)", "done": str(max_iter <= 0), "converged": "false"}
        first = seeds.withColumns({name: F.expr(value) for name, value in nothing.items()})
        runs.commit(-1, 0, first.to(spark.createDataFrame([], STATE_SCHEMA).schema))
    start = runs.last(-1)
    size = start.agg(F.sum(F.size("center")).alias("coords"), F.max(F.size("center")).alias("dim")).first()
    blocks = math.ceil((size["coords"] or 0) / MAX_BROADCAST_COORDS)
    # 40 bits of hash leave room to sum the members of very large clusters.
    marked = points.select(
        "dataset", "features", F.shiftright(F.xxhash64("dataset", "line_no"), 24).alias("mark")
    )
    pts = None
    try:
        for block in range(blocks):
            state = runs.last(block)
            if state is None:
                state = start.filter(F.pmod(F.xxhash64("run"), F.lit(blocks)) == block)
            left = state.filter(~F.col("done")).collect()
            if left:
                pts = pts or _dealt(materialize(pack(spread(marked)), "kmeans-tiles")).cache()
                _run_block(pts, left, runs, block, size["dim"], tol, max_iter, seconds_per_commit)
    finally:
        if pts:
            pts.unpersist()
    return runs


def _dealt(tiles: DataFrame) -> DataFrame:
    """``tiles`` in so many partitions that none holds much more than ``TASK_BYTES`` of coordinates."""
    size = tiles.agg(F.sum(F.length("points"))).first()[0] or 0
    parts = math.ceil(size / TASK_BYTES)
    return tiles.repartition(parts) if parts > tiles.rdd.getNumPartitions() else tiles


def _run_block(
    pts: DataFrame, rows: list[Row], runs: KMeansRuns, block: int, max_dim: int,
    tol: float, max_iter: int, seconds_per_commit: float,
) -> None:
    """Iterate one block of runs from their last state until all are done."""
    spark = pts.sparkSession
    by_run: dict[str, list[Row]] = {}
    for row in rows:
        by_run.setdefault(row["run"], []).append(row)
    active = [_Run(found) for found in by_run.values()]
    coords = [f"s{i}" for i in range(max_dim)]
    schema = "run int, i int, n bigint, members bigint, " + ", ".join(f"{c} double" for c in coords)
    round_no, pending, committed = rows[0]["round"], [], time.monotonic()
    while active:
        round_no += 1
        by_dataset: dict[str, list[tuple[int, np.ndarray]]] = {}
        for number, run in enumerate(active):
            by_dataset.setdefault(run.dataset, []).append((number, run.centers))
        models = spark.sparkContext.broadcast(by_dataset)
        parts = pts.mapInArrow(_partial_sums(models, max_dim), schema)
        totals = parts.filter("n > 0").groupBy("run", "i").agg(
            *[F.sum(c).alias(c) for c in ["n", "members", *coords]]
        )
        sums: list[dict[int, Row]] = [{} for _ in active]
        for row in totals.collect():  # at most one row per center
            sums[row["run"]][row["i"]] = row
        models.destroy()
        still = []
        for run, found in zip(active, sums):
            state, done = run.advance(found, round_no, tol, max_iter)
            pending += state
            if not done:
                still.append(run)
        active = still
        due = time.monotonic() - committed >= seconds_per_commit or len(pending) * max_dim >= MAX_PENDING_COORDS
        if due or not active:
            runs.commit(block, round_no, spark.createDataFrame(pending, STATE_SCHEMA))
            pending, committed = [], time.monotonic()


def run_cost(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Per run: the sum over its dataset's points of the squared distance to the nearest center."""
    n_coords = centers.agg(F.coalesce(F.sum(F.size("center")), F.lit(0))).first()[0]
    assigned = assign(points, centers.select("run", "dataset", "cluster_id", "center"), int(n_coords))
    return assigned.groupBy("run").agg(F.sum("sq_dist").alias("cost"))
