"""Jobs that judge and refine clusterings: better seeds, separation, dependence on the start, mixtures and density."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.vectors import sq_dist_sql
from cohortkit.operators import density
from cohortkit.operators import kmeans as km
from cohortkit.operators.mixture import fit_mixtures
from cohortkit.operators.plusplus import seed_plus_plus
from cohortkit.plans.clustering import MAX_ITER, RANDOM_SEED, PointTables, first_k_runs, saved_center_runs
from cohortkit.plans.common import job_dir
from cohortkit.sources.storage import materialize
from cohortkit.sources.tables import LineTables

MIXTURE_ROUNDS = 20
# Points this close are neighbours, and a point with so many of them, itself included, is in a dense place.
DENSE_RADIUS = 10.0
DENSE_POINTS = 5


def kmeans_seed_plus_plus(
    spark: SparkSession, data_dir: LineTables, out_dir: str | None = None, seed: int = RANDOM_SEED
) -> DataFrame:
    """Cluster every point file from k-means++ seeds and compare the cost with that of first-k seeds.

    Returns ``dataset, cluster_id, seed_line_no, center, n, cost, first_cost``; both costs repeat on each
    row of a dataset. Both runs of all files iterate together. Rounds are committed under ``<out>/runs``.
    """
    out = job_dir(spark, out_dir, "kmeans_seed_plus_plus")
    t = PointTables(spark, data_dir)
    drawn = materialize(seed_plus_plus(t.points, t.wants(), seed), "seeds-plus-plus")
    first = km.seed_first_k(t.points, t.wants())

    def named(seeds: DataFrame, start: str) -> DataFrame:
        return seeds.select(F.concat("dataset", F.lit(start)).alias("run"), "dataset", "cluster_id", "center")

    seeds = named(drawn, "#far").unionByName(named(first, "#first"))
    final = materialize(km.lloyd(t.points, seeds, max_iter=MAX_ITER, folder=f"{out}/runs").final(), "final-centers")
    cost = km.run_cost(t.points, final)
    costs = final.select("run", "dataset").distinct().join(cost, "run").groupBy("dataset").agg(
        F.max(F.when(F.col("run").endswith("#far"), F.col("cost"))).alias("cost"),
        F.max(F.when(F.col("run").endswith("#first"), F.col("cost"))).alias("first_cost"),
    )
    return (
        final.where(F.col("run").endswith("#far"))
        .join(drawn.select("dataset", "cluster_id", F.col("line_no").alias("seed_line_no")), ["dataset", "cluster_id"])
        .join(costs, "dataset")
        .select("dataset", "cluster_id", "seed_line_no", "center", "n", "cost", "first_cost")
    )


# --------------------------------------------------------------------------- silhouette


def cluster_moments(labelled: DataFrame, centers: DataFrame) -> DataFrame:
    """Size, mean and mean squared distance to the mean of every cluster with points.

    ``labelled`` has ``run, dataset, cluster_id, features`` and ``centers`` a point near each cluster
    (``run, cluster_id, center``). Sums are taken of differences to it, so they stay small and exact enough
    wherever the points lie. Returns ``run, dataset, cluster_id, center, n, spread``.
    """
    near = labelled.join(centers.select("run", "cluster_id", "center"), ["run", "cluster_id"])
    each = near.select(
        "run", "dataset", "cluster_id", F.posexplode(F.expr("zip_with(features, center, (x, c) -> x - c)")).alias("i", "x")
    )
    sums = each.groupBy("run", "dataset", "cluster_id", "i").agg(
        F.avg("x").alias("mean"), F.avg(F.col("x") * F.col("x")).alias("square"), F.count("*").alias("n")
    )
    moved = sums.groupBy("run", "dataset", "cluster_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "mean"))), lambda m: m["mean"]).alias("moved"),
        F.max("n").alias("n"),
        F.greatest(F.sum(F.col("square") - F.col("mean") * F.col("mean")), F.lit(0.0)).alias("spread"),
    )
    return moved.join(centers.select("run", "cluster_id", "center"), ["run", "cluster_id"]).select(
        "run", "dataset", "cluster_id", F.expr("zip_with(center, moved, (c, m) -> c + m)").alias("center"), "n", "spread"
    )


def silhouettes(labelled: DataFrame, centers: DataFrame) -> DataFrame:
    """Silhouette of every cluster by squared distances: ``run, dataset, cluster_id, n, silhouette``.

    The mean squared distance from a point to all points of a cluster is its squared distance to their mean
    plus their spread around it. So points meet one row per cluster, never each other, and the result is
    exact. Runs with points in only one cluster give no row.
    """
    moments = materialize(cluster_moments(labelled, centers), "cluster-moments")
    models = moments.groupBy("run", "dataset").agg(
        F.collect_list(F.struct("cluster_id", "center", "n", "spread")).alias("centers")
    ).where(F.size("centers") > 1)
    n_coords = int(moments.agg(F.coalesce(F.sum(F.size("center")), F.lit(0))).first()[0])
    paired = km.attach_centers(labelled.withColumnRenamed("run", "own_run"), models, n_coords).where("run = own_run")
    far = sq_dist_sql("features", "c.center")
    means = paired.select(
        "run", "dataset", "cluster_id",
        F.expr(f"transform(centers, c -> named_struct('id', c.cluster_id, 'n', c.n, 'mean', {far} + c.spread))").alias("d"),
    )
    own = F.get(F.filter("d", lambda c: c["id"] == F.col("cluster_id")), F.lit(0))
    other = F.array_min(F.transform(F.filter("d", lambda c: c["id"] != F.col("cluster_id")), lambda c: c["mean"]))
    sides = means.select("run", "dataset", "cluster_id", own.alias("own"), other.alias("b")).withColumn(
        # The point itself, at distance 0, is not among the others of its cluster.
        "a", F.when(F.col("own.n") > 1, F.col("own.mean") * F.col("own.n") / F.greatest(F.col("own.n") - 1, F.lit(1)))
    )
    largest = F.greatest("a", "b")
    value = F.when(F.col("a").isNotNull() & (largest > 0), (F.col("b") - F.col("a")) / F.when(largest > 0, largest))
    return sides.groupBy("run", "dataset", "cluster_id").agg(
        F.count("*").alias("n"), F.avg(F.coalesce(value, F.lit(0.0))).alias("silhouette")
    )


def kmeans_silhouette(spark: SparkSession, data_dir: LineTables, out_dir: str | None = None) -> DataFrame:
    """How well the final first-k clusters of every point file are separated.

    Returns ``dataset, cluster_id, n, silhouette, dataset_silhouette``: the mean silhouette, by squared
    distances, of a cluster's points and of all points of the file. Values near 1 mean well separated
    clusters, values around 0 clusters that touch.
    """
    out = job_dir(spark, out_dir, "kmeans_silhouette")
    t, runs = first_k_runs(spark, data_dir, out)
    labelled, final = _labelled(t, runs.final())
    whole = Window.partitionBy("dataset")  # one row a cluster
    total = F.sum(F.col("silhouette") * F.col("n")).over(whole) / F.sum("n").over(whole)
    return silhouettes(labelled, final).select(
        "dataset", "cluster_id", "n", "silhouette", total.alias("dataset_silhouette")
    )


def _labelled(t: PointTables, final: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All points with their nearest final center, and these centers; both stored."""
    final = materialize(final.select("run", "dataset", "cluster_id", "center"), "final-centers")
    n_coords = int(final.agg(F.coalesce(F.sum(F.size("center")), F.lit(0))).first()[0])
    return materialize(km.assign(t.points, final, n_coords), "labels"), final


# --------------------------------------------------------------------------- agreement


def kmeans_agreement(spark: SparkSession, data_dir: LineTables, out_dir: str | None = None) -> DataFrame:
    """How far the clusters of a point file depend on where the clustering starts.

    Compares the run from the first points with that from the saved centers, over all pairs of points:
    ``n_both`` pairs share a cluster in both runs, ``n_first`` and ``n_saved`` in one of them, ``n_neither`` in
    none. ``adjusted_rand`` is 1 for equal groups and about 0 for unrelated ones. Pairs are counted from the
    sizes of the clusters and of their overlaps, never built.
    """
    out = job_dir(spark, out_dir, "kmeans_agreement")
    t, first = first_k_runs(spark, data_dir, f"{out}/first")
    saved = saved_center_runs(spark, data_dir, t, f"{out}/saved")
    labels = [_labelled(t, runs.final())[0].select("dataset", "line_no", "cluster_id") for runs in (first, saved)]
    both = labels[0].join(labels[1].withColumnRenamed("cluster_id", "saved_id"), ["dataset", "line_no"])
    overlaps = materialize(both.groupBy("dataset", "cluster_id", "saved_id").agg(F.count("*").alias("n")), "overlaps")

    def pairs(*cluster: str) -> DataFrame:
        """Pairs of points that share the given clusters, per dataset."""
        sizes = overlaps.groupBy("dataset", *cluster).agg(F.sum("n").alias("n"))
        return sizes.groupBy("dataset").agg(F.sum(F.expr("n * (n - 1) div 2")).alias("_".join(["pairs", *cluster])))

    n = overlaps.groupBy("dataset").agg(F.sum("n").alias("n"))
    joined = n.join(pairs("cluster_id", "saved_id"), "dataset").join(pairs("cluster_id"), "dataset").join(
        pairs("saved_id"), "dataset"
    )
    counted = joined.select(
        "dataset",
        "n",
        F.col("pairs_cluster_id_saved_id").alias("n_both"),
        F.expr("pairs_cluster_id - pairs_cluster_id_saved_id").alias("n_first"),
        F.expr("pairs_saved_id - pairs_cluster_id_saved_id").alias("n_saved"),
        F.expr("n * (n - 1) div 2 - pairs_cluster_id - pairs_saved_id + pairs_cluster_id_saved_id").alias("n_neither"),
    )
    return counted.withColumn("adjusted_rand", _adjusted_rand(*map(F.col, ("n_both", "n_first", "n_saved", "n_neither"))))


def _adjusted_rand(both: Column, first: Column, second: Column, neither: Column) -> Column:
    a, b, c, d = (pairs.cast("double") for pairs in (both, first, second, neither))
    chance = (a + b) * (b + d) + (a + c) * (c + d)
    return F.when((b == 0) & (c == 0), 1.0).otherwise(2 * (a * d - b * c) / F.when(chance != 0, chance))


# --------------------------------------------------------------------------- mixtures


def mixture_clusters(
    spark: SparkSession, data_dir: LineTables, out_dir: str | None = None, rounds: int = MIXTURE_ROUNDS
) -> DataFrame:
    """Overlapping groups of different size, spread and direction, which start from the first-k clusters.

    Returns a row per component: ``dataset, cluster_id, weight, center, covariance, log_likelihood``.
    """
    out = job_dir(spark, out_dir, "mixture_clusters")
    t, runs = first_k_runs(spark, data_dir, out)
    labelled, final = _labelled(t, runs.final())
    return fit_mixtures(labelled, final, rounds)


# --------------------------------------------------------------------------- density


def density_clusters(
    spark: SparkSession, data_dir: LineTables, radius: float = DENSE_RADIUS, min_points: int = DENSE_POINTS
) -> DataFrame:
    """Groups of any shape and unknown number in every point file, with stray points set apart.

    Returns a row per valid point: ``dataset, line_no, is_core, cluster_id`` (null for stray points). Headers
    play no part, so files that k-means skips are included.
    """
    return density.density_clusters(PointTables(spark, data_dir).points, radius, min_points)
