"""Clustering jobs over point files, with Lloyd's k-means.

Per dataset: line 0 is the header ``k,total`` (total is informational), empty lines are
skipped, and valid points have exactly ``d`` finite decimal coordinates (``d`` the most
frequent field count). Datasets with a bad header, ``k < 1`` or fewer than ``k`` valid points
are reported as skipped. Saved center files restart or apply a model: their nonempty lines
in line_no order are clusters 0..k-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.keys import unit_hash
from cohortkit.functions.vectors import distances
from cohortkit.operators import kmeans as km
from cohortkit.operators.points import (
    STATUS_OK,
    center_file_stats,
    classify_point_lines,
    headers,
    parse_centers,
    point_dims,
)
from cohortkit.plans.common import job_dir
from cohortkit.sources.storage import materialize
from cohortkit.sources.tables import LineTables, center_lines, point_lines
from cohortkit.sources.text import scan_line_table, write_centers

MAX_ITER = 100
# Seed of the reproducible random draws (seeding, restarts, samples).
RANDOM_SEED = 7
# Tolerance of the tolerant run: a coordinate must move by more than this to count.
TOLERANCE = 0.5
ELBOW_KS = range(1, 11)
POOLED_K = 8
RESTARTS = 5
SAMPLE_FRACTION = 0.1
SAMPLE_MIN_POINTS = 1000


class PointTables:
    """The parsed point files of one data folder.

    Only a row per file is stored. Jobs that pass over the points many times ask to have those stored too
    (``reused``); for others a point is parsed where it is read.
    """

    def __init__(self, spark: SparkSession, data_dir: LineTables, reused: bool = True):
        self.spark = spark
        self.lines = point_lines(spark, data_dir)
        self.dims = materialize(point_dims(self.lines), "point-dims")
        classified = classify_point_lines(self.lines, self.dims)
        if reused:
            classified = materialize(classified, "point-lines")
        self.classified = classified
        self.points = classified.filter(F.col("kind") == "valid").select(
            "dataset", "line_no", "features"
        )
        counts = classified.groupBy("dataset").agg(
            F.sum((F.col("kind") == "valid").cast("long")).alias("n_valid"),
            F.sum((F.col("kind") == "blank").cast("long")).alias("n_blank"),
            F.sum((F.col("kind") == "bad").cast("long")).alias("n_bad"),
        )
        datasets = self.lines.select("dataset").distinct()
        stats = (
            datasets.join(headers(self.lines), "dataset", "left")
            .join(self.dims, "dataset", "left")
            .join(counts, "dataset", "left")
            .fillna(0, subset=["n_valid", "n_blank", "n_bad"])
        )
        status = (
            F.when(F.col("k").isNull(), F.lit("bad_header"))
            .when(F.col("k") < 1, F.lit("k_invalid"))
            .when(F.col("n_valid") < F.col("k"), F.lit("too_few_points"))
            .otherwise(F.lit(STATUS_OK))
        )
        self.stats = materialize(
            stats.select(
                "dataset", "k", "total", "d", "n_valid", "n_blank", "n_bad",
                (F.col("total") == F.col("n_valid")).alias("total_matches"),
                status.alias("status"),
            ),
            "point-stats",
        )

    def wants(self) -> DataFrame:
        """Datasets that can be clustered with their header k: ``dataset, k, n``."""
        return self.stats.filter(F.col("status") == STATUS_OK).select(
            "dataset", "k", F.col("n_valid").alias("n")
        )

    def skipped(self) -> DataFrame:
        return self.stats.filter(F.col("status") != STATUS_OK).select("dataset", "status")

    def bad_lines(self) -> DataFrame:
        return self.classified.filter(F.col("kind") == "bad").select("dataset", "line_no", "line")


def _as_runs(seeds: DataFrame) -> DataFrame:
    return seeds.select(F.col("dataset").alias("run"), "dataset", "cluster_id", "center")


def _publish_final(final: DataFrame, out: str) -> DataFrame:
    """Write the final centers, unless an earlier call with the same committed rounds did."""
    result = final.select(
        "dataset", "cluster_id", "center", "n", F.col("iterations").cast("int").alias("iterations"),
        "converged",
    )
    write_centers(result, f"{out}/centers", mode="ignore")
    return result


# --------------------------------------------------------------------------- checks and loads


def point_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point file: header, dimension, valid/blank/bad line counts and status."""
    return PointTables(spark, data_dir, reused=False).stats


def point_table_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load point files into a header table and a point-vector table, quarantining bad lines.

    Writes ``<out>/headers`` (dataset, k, total), ``<out>/points`` (dataset, line_no, features)
    and ``<out>/quarantine`` (dataset, line_no, line). Returns the point table.
    """
    out = job_dir(spark, out_dir, "point_table_load")
    t = PointTables(spark, data_dir, reused=False)
    t.stats.select("dataset", "k", "total").write.mode("errorifexists").parquet(f"{out}/headers")
    t.points.write.mode("errorifexists").parquet(f"{out}/points")
    t.bad_lines().write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/points")


def center_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved center file: centers, blanks, dimension, header k, point dimension, status."""
    return center_file_stats(center_lines(spark, data_dir), point_lines(spark, data_dir))


# --------------------------------------------------------------------------- seeds


def seed_first_k(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The first k valid points of every clusterable file, saved as its center file."""
    out = job_dir(spark, out_dir, "seed_first_k")
    t = PointTables(spark, data_dir, reused=False)
    seeds = materialize(km.seed_first_k(t.points, t.wants()), "seeds-first-k")
    write_centers(seeds, f"{out}/centers")
    return seeds.select("dataset", "cluster_id", "line_no", "center")


def seed_random_k(spark: SparkSession, data_dir: str, seed: int = RANDOM_SEED) -> DataFrame:
    """k valid points of every clusterable file, drawn uniformly without replacement."""
    t = PointTables(spark, data_dir, reused=False)
    return km.seed_random_k(t.points, t.wants(), seed).select(
        "dataset", "cluster_id", "line_no", "center"
    )


# --------------------------------------------------------------------------- saved centers


def _center_files(spark: SparkSession, data_dir: LineTables, t: PointTables) -> DataFrame:
    """Every center file with what keeps it from being used: ``dataset, status``."""
    checks = center_file_stats(center_lines(spark, data_dir), t.lines)
    few = (F.col("status") == STATUS_OK) & (F.coalesce("n_valid", F.lit(0)) < F.col("k_centers"))
    return checks.join(t.stats.select("dataset", "n_valid"), "dataset", "left").select(
        "dataset", F.when(few, F.lit("too_few_points")).otherwise(F.col("status")).alias("status")
    )


def _saved_centers(spark: SparkSession, data_dir: LineTables, t: PointTables) -> DataFrame:
    """Centers of the saved files that fit their points: ``dataset, cluster_id, center``."""
    usable = _center_files(spark, data_dir, t).filter(F.col("status") == STATUS_OK)
    centers = parse_centers(center_lines(spark, data_dir)).join(
        usable.select("dataset"), "dataset", "left_semi"
    )
    return materialize(centers.select("dataset", "cluster_id", "center"), "saved-centers")


def _n_coords(centers: DataFrame) -> int:
    return int(centers.agg(F.coalesce(F.sum(F.size("center")), F.lit(0))).first()[0])


def center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared distance from every valid point to every saved center of its dataset."""
    t = PointTables(spark, data_dir, reused=False)
    centers = _as_runs(_saved_centers(spark, data_dir, t))
    paired = km.attach_centers(t.points, km.center_arrays(centers), _n_coords(centers))
    each = F.explode(distances("features", "centers"))
    return paired.select("dataset", "line_no", each.alias("c")).select(
        "dataset", "line_no", "c.cluster_id", "c.sq_dist"
    )


def assign_to_saved_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid point with its nearest saved center (ties to the lowest cluster_id)."""
    t = PointTables(spark, data_dir, reused=False)
    centers = _as_runs(_saved_centers(spark, data_dir, t))
    return km.assign(t.points, centers, _n_coords(centers)).select(
        "dataset", "line_no", "cluster_id", "sq_dist"
    )


def kmeans_round(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One round from each saved center file: new centers, sizes, moves, convergence.

    Writes ``flag,x,y`` lines (flag 1 when the center moved) under ``<out>/centers``.
    """
    out = job_dir(spark, out_dir, "kmeans_round")
    t = PointTables(spark, data_dir, reused=False)
    centers = _as_runs(_saved_centers(spark, data_dir, t))
    one = km.lloyd(t.points, centers, max_iter=1).rounds().filter("round = 1")
    result = one.select(
        "dataset", "cluster_id", "center", "n", "changed",
        F.bool_or("changed").over(Window.partitionBy("run")).alias("any_changed"),
    )
    write_centers(result, f"{out}/centers", flag="changed")
    return result


def kmeans_resume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restart clustering from each saved center file and iterate to convergence.

    Rounds are committed under ``<out>/runs``; calling again with the same ``out_dir`` resumes
    after the last committed round. Final centers go to ``<out>/centers``; center files that don't fit
    their points, with the reason, to ``<out>/skipped``.
    """
    out = job_dir(spark, out_dir, "kmeans_resume")
    t = PointTables(spark, data_dir)
    unfit = _center_files(spark, data_dir, t).filter(F.col("status") != STATUS_OK)
    unfit.write.mode("ignore").parquet(f"{out}/skipped")
    return _publish_final(saved_center_runs(spark, data_dir, t, out).final(), out)


def saved_center_runs(spark: SparkSession, data_dir: LineTables, t: PointTables, out: str) -> km.KMeansRuns:
    """Cluster every file with usable saved centers from these."""
    centers = _as_runs(_saved_centers(spark, data_dir, t))
    return km.lloyd(t.points, centers, max_iter=MAX_ITER, folder=f"{out}/runs")


# --------------------------------------------------------------------------- first-k runs


def first_k_runs(
    spark: SparkSession, data_dir: LineTables, out: str, tol: float = 0.0
) -> tuple[PointTables, km.KMeansRuns]:
    """Cluster every clusterable file from its first k points; also returns its parsed points."""
    t = PointTables(spark, data_dir)
    t.skipped().write.mode("ignore").parquet(f"{out}/skipped")
    seeds = _as_runs(km.seed_first_k(t.points, t.wants()))
    return t, km.lloyd(t.points, seeds, tol=tol, max_iter=MAX_ITER, folder=f"{out}/runs")


def kmeans_first_seeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster every point file into its header's k groups, seeded with its first k points.

    Skipped datasets go to ``<out>/skipped``, unreadable point lines to ``<out>/set_aside``,
    committed rounds to ``<out>/runs`` (a rerun with the same ``out_dir`` resumes), final centers
    to ``<out>/centers``.
    """
    out = job_dir(spark, out_dir, "kmeans_first_seeds")
    t, runs = first_k_runs(spark, data_dir, out)
    t.bad_lines().write.mode("ignore").parquet(f"{out}/set_aside")
    return _publish_final(runs.final(), out)


def kmeans_tolerance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First-k clustering that stops once no coordinate moves by more than ``TOLERANCE``."""
    out = job_dir(spark, out_dir, "kmeans_tolerance")
    _, runs = first_k_runs(spark, data_dir, out, tol=TOLERANCE)
    return _publish_final(runs.final(), out)


def kmeans_trace(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Centers, sizes and change flags after every round of first-k clustering (round 0: seeds)."""
    out = job_dir(spark, out_dir, "kmeans_trace")
    _, runs = first_k_runs(spark, data_dir, out)
    return runs.rounds().select("dataset", "round", "cluster_id", "center", "n", "changed")


def kmeans_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The final cluster of every valid point after first-k clustering, with its distance."""
    out = job_dir(spark, out_dir, "kmeans_labels")
    t, runs = first_k_runs(spark, data_dir, out)
    return _labels(t, runs.final())


def _labels(t: PointTables, final: DataFrame) -> DataFrame:
    centers = materialize(final.select("run", "dataset", "cluster_id", "center"), "final-centers")
    return km.assign(t.points, centers, _n_coords(centers)).select(
        "dataset", "line_no", "cluster_id", "sq_dist"
    )


def _report(t: PointTables, final: DataFrame) -> tuple[DataFrame, DataFrame]:
    final = materialize(final, "final-centers")
    labels = materialize(_labels(t, final), "labels")
    per_cluster = labels.groupBy("dataset", "cluster_id").agg(
        F.count("*").alias("n"),
        F.sum("sq_dist").alias("sse"),
        F.max("sq_dist").alias("max_sq_dist"),
    )
    report = final.select("dataset", "cluster_id", "center").join(
        per_cluster, ["dataset", "cluster_id"], "left"
    ).fillna(0, subset=["n"]).fillna(0.0, subset=["sse"])
    # k rows per dataset: the window holds one model at a time.
    report = report.withColumn("dataset_cost", F.sum("sse").over(Window.partitionBy("dataset")))
    return labels, report.select(
        "dataset", "cluster_id", "n", "sse", "max_sq_dist", "center", "dataset_cost"
    )


def kmeans_cluster_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Size, squared error and spread of every final first-k cluster, and each dataset's cost."""
    out = job_dir(spark, out_dir, "kmeans_cluster_report")
    t, runs = first_k_runs(spark, data_dir, out)
    return _report(t, runs.final())[1]


def kmeans_outliers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Points whose squared distance exceeds 9x their cluster's mean squared distance."""
    out = job_dir(spark, out_dir, "kmeans_outliers")
    t, runs = first_k_runs(spark, data_dir, out)
    labels, report = _report(t, runs.final())
    m = report.filter(F.col("sse") > 0).select(
        "dataset", "cluster_id", (F.col("sse") / F.col("n")).alias("m")
    )
    return labels.join(m, ["dataset", "cluster_id"]).filter(
        F.col("sq_dist") > F.lit(9.0) * F.col("m")
    ).select("dataset", "line_no", "cluster_id", "sq_dist", (F.col("sq_dist") / F.col("m")).alias("ratio"))


# --------------------------------------------------------------------------- many runs


def kmeans_elbow(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clustering cost of every point file for k = 1..10 (first-k seeds), to choose k.

    All (dataset, k) runs are clustered by the same Spark jobs; the k of a run is the number
    after its last ``#k=``.
    """
    out = job_dir(spark, out_dir, "kmeans_elbow")
    t = PointTables(spark, data_dir)
    usable = t.stats.filter(
        (F.col("status") != "bad_header") & (F.col("n_valid") >= ELBOW_KS[0])
    ).select("dataset", F.col("n_valid").alias("n"))
    last_k = F.least(F.lit(ELBOW_KS[-1]), F.col("n")).cast("int")
    wants = usable.withColumn("k", F.explode(F.sequence(F.lit(ELBOW_KS[0]), last_k)))
    top = wants.groupBy("dataset", "n").agg(F.max("k").alias("k"))
    first = km.seed_first_k(t.points, top)
    seeds = first.join(wants.select("dataset", F.col("k").alias("run_k")), "dataset").filter(
        F.col("cluster_id") < F.col("run_k")
    )
    seeds = seeds.select(
        F.concat_ws("#k=", "dataset", F.col("run_k").cast("string")).alias("run"),
        "dataset", "cluster_id", "center",
    )
    runs = km.lloyd(t.points, seeds, max_iter=MAX_ITER, folder=f"{out}/runs")
    final = materialize(runs.final(), "elbow-final")
    cost = km.run_cost(t.points, final)
    per_run = final.groupBy("run", "dataset").agg(
        F.max("iterations").alias("iterations"), F.max(F.col("converged").cast("int")).alias("c")
    )
    return per_run.join(cost, "run", "left").select(
        "dataset",
        F.element_at(F.split("run", "#k="), -1).cast("int").alias("k"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
        F.col("iterations").cast("int").alias("iterations"),
        (F.col("c") == 1).alias("converged"),
    )


def kmeans_all_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster the two-dimensional points of all files together into ``POOLED_K`` groups.

    Seeds are the first points ordered by dataset (binary) then line_no, found by a
    distributed top-k, never by sorting all points in one task.
    """
    out = job_dir(spark, out_dir, "kmeans_all_points")
    t = PointTables(spark, data_dir)
    two_d = t.points.join(t.dims.filter(F.col("d") == 2).select("dataset"), "dataset", "left_semi")
    first = two_d.orderBy("dataset", "line_no").limit(POOLED_K)
    w = Window.orderBy("dataset", "line_no")
    seeds = first.select(
        F.lit("all").alias("run"),
        F.lit("all").alias("dataset"),
        (F.row_number().over(w) - 1).cast("int").alias("cluster_id"),
        F.col("features").alias("center"),
    )
    seeds = materialize(seeds, "pooled-seeds")
    if seeds.count() < POOLED_K:
        return spark.createDataFrame(
            [], "cluster_id int, center array<double>, n bigint, iterations int, converged boolean"
        )
    # Line numbers repeat across files; the pooled points need one number each.
    pooled = two_d.select(
        F.lit("all").alias("dataset"), F.xxhash64("dataset", "line_no").alias("line_no"), "features"
    )
    runs = km.lloyd(pooled, seeds, max_iter=MAX_ITER, folder=f"{out}/runs")
    final = runs.final()
    return final.select(
        "cluster_id", "center", "n", F.col("iterations").cast("int").alias("iterations"), "converged"
    )


def kmeans_random_seeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = RANDOM_SEED
) -> DataFrame:
    """Cluster every point file into its header's k groups from k randomly drawn points."""
    out = job_dir(spark, out_dir, "kmeans_random_seeds")
    t = PointTables(spark, data_dir)
    t.skipped().write.mode("ignore").parquet(f"{out}/skipped")
    seeds = _as_runs(km.seed_random_k(t.points, t.wants(), seed))
    runs = km.lloyd(t.points, seeds, max_iter=MAX_ITER, folder=f"{out}/runs")
    return _publish_final(runs.final(), out)


def kmeans_best_of_restarts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restarts: int = RESTARTS,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Random-seed clustering ``restarts`` times per point file; keep the lowest-cost run.

    All restarts of all files iterate together. Output per (dataset, cluster_id): the best
    run's center, n, iterations, converged, its cost and which restart it was.
    """
    out = job_dir(spark, out_dir, "kmeans_best_of_restarts")
    t = PointTables(spark, data_dir)
    wants = t.wants()
    parts = []
    for r in range(restarts):
        s = km.seed_random_k(t.points, wants, seed + r)
        parts.append(
            s.select(
                F.concat_ws("#r=", "dataset", F.lit(str(r))).alias("run"),
                "dataset", "cluster_id", "center",
            )
        )
    seeds = parts[0]
    for p in parts[1:]:
        seeds = seeds.unionByName(p)
    runs = km.lloyd(t.points, seeds, max_iter=MAX_ITER, folder=f"{out}/runs")
    final = materialize(runs.final(), "restart-final")
    cost = km.run_cost(t.points, final)
    scored = cost.join(final.select("run", "dataset").distinct(), "run").select(
        "run",
        "dataset",
        F.regexp_extract("run", "#r=([0-9]+)$", 1).cast("int").alias("restart"),
        "cost",
    )
    best = scored.groupBy("dataset").agg(F.min(F.struct("cost", "restart", "run")).alias("b"))
    chosen = best.select("dataset", "b.run", "b.cost", "b.restart")
    return final.join(chosen.drop("dataset"), "run").select(
        "dataset", "cluster_id", "center", "n",
        F.col("iterations").cast("int").alias("iterations"), "converged", "cost", "restart",
    )


def kmeans_sampled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = SAMPLE_FRACTION,
    min_points: int = SAMPLE_MIN_POINTS,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Approximate first-k clustering from a random sample of each file's valid points.

    Each file keeps a reproducible Bernoulli sample of ``fraction`` of its points (at least
    about ``min_points``, never fewer than its k, all of a small file); Lloyd's rounds run on the
    sample only, and one final pass over all points gives each cluster's full size and the
    full-data cost.
    """
    out = job_dir(spark, out_dir, "kmeans_sampled")
    t = PointTables(spark, data_dir)
    wants = t.wants()
    draw = unit_hash("dataset", "line_no", seed=seed)
    # The k smallest draws of a file always belong to its sample.
    least = km.random_k(t.points, wants, seed).groupBy("dataset").agg(F.max("u").alias("least"))
    rate = F.greatest(F.lit(fraction), F.lit(float(min_points)) / F.col("n"))
    bounds = wants.join(least, "dataset").select("dataset", "least", rate.alias("rate"))
    sample = t.points.join(bounds, "dataset").filter((draw < F.col("rate")) | (draw <= F.col("least")))
    sample = materialize(sample.select("dataset", "line_no", "features"), "kmeans-sample")
    sizes = sample.groupBy("dataset").agg(F.count("*").alias("n"))
    wants = wants.select("dataset", "k").join(sizes, "dataset")
    seeds = _as_runs(km.seed_first_k(sample, wants))
    runs = km.lloyd(sample, seeds, max_iter=MAX_ITER, folder=f"{out}/runs")
    final = materialize(runs.final(), "sampled-final")
    labels = km.assign(t.points, final.select("run", "dataset", "cluster_id", "center"), _n_coords(final))
    full = labels.groupBy("dataset", "cluster_id").agg(
        F.count("*").alias("n_full"), F.sum("sq_dist").alias("sse_full")
    )
    return final.join(full, ["dataset", "cluster_id"], "left").select(
        "dataset", "cluster_id", "center", F.col("n").alias("n_sample"),
        F.coalesce(F.col("n_full"), F.lit(0)).alias("n"),
        F.coalesce(F.col("sse_full"), F.lit(0.0)).alias("sse"),
        F.col("iterations").cast("int").alias("iterations"), "converged",
    )


# --------------------------------------------------------------------------- expected-result SQL

# DuckDB: point lines classified as the jobs classify them, the dimension of each file, its
# header, per-file statistics, and the saved center files with their checks.
POINTS_CTES_SQL = r"""
pl AS (SELECT dataset, line_no, line, string_split(line, ',') AS f FROM point_lines),
dim_counts AS (
    SELECT dataset, len(f) AS nf, count(*) AS c FROM pl WHERE line_no > 0 AND line <> ''
    GROUP BY dataset, len(f)
),
dims AS (
    SELECT dataset, CAST(min(nf) FILTER (WHERE c = maxc) AS INTEGER) AS d
    FROM (SELECT *, max(c) OVER (PARTITION BY dataset) AS maxc FROM dim_counts) GROUP BY dataset
),
classified AS (
    SELECT pl.dataset, pl.line_no, pl.line,
        CASE WHEN pl.line = '' THEN 'blank'
             WHEN len(f) = d AND list_bool_and(list_transform(f, lambda x:
                  regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                  AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) THEN 'valid'
             ELSE 'bad' END AS kind,
        list_transform(f, lambda x: TRY_CAST(x AS DOUBLE)) AS features
    FROM pl LEFT JOIN dims USING (dataset) WHERE pl.line_no > 0
),
header_parts AS (
    SELECT dataset,
        len(f) = 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
            AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AS ok,
        f
    FROM pl WHERE line_no = 0
),
headers AS (
    SELECT dataset, CASE WHEN ok THEN TRY_CAST(f[1] AS INTEGER) END AS k,
           CASE WHEN ok THEN TRY_CAST(f[2] AS BIGINT) END AS total
    FROM header_parts
),
counts AS (
    SELECT dataset, count(*) FILTER (WHERE kind = 'valid') AS n_valid,
           count(*) FILTER (WHERE kind = 'blank') AS n_blank, count(*) FILTER (WHERE kind = 'bad') AS n_bad
    FROM classified GROUP BY dataset
),
stats AS (
    SELECT ds.dataset, h.k, h.total, dims.d, coalesce(c.n_valid, 0) AS n_valid,
           coalesce(c.n_blank, 0) AS n_blank, coalesce(c.n_bad, 0) AS n_bad
    FROM (SELECT DISTINCT dataset FROM point_lines) ds
    LEFT JOIN headers h USING (dataset) LEFT JOIN dims USING (dataset) LEFT JOIN counts c USING (dataset)
),
point_stats AS (
    SELECT *, total = n_valid AS total_matches,
        CASE WHEN k IS NULL THEN 'bad_header' WHEN k < 1 THEN 'k_invalid'
             WHEN n_valid < k THEN 'too_few_points' ELSE 'ok' END AS status
    FROM stats
),
valid_points AS (SELECT dataset, line_no, features FROM classified WHERE kind = 'valid'),
centers AS (
    SELECT dataset, line_no,
        CAST(row_number() OVER (PARTITION BY dataset ORDER BY line_no) - 1 AS INTEGER) AS cluster_id,
        len(string_split(line, ',')) AS n_fields,
        list_bool_and(list_transform(string_split(line, ','), lambda x:
            regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) AS parsed,
        list_transform(string_split(line, ','), lambda x: TRY_CAST(x AS DOUBLE)) AS center,
        line
    FROM center_lines WHERE line <> ''
),
center_files AS (
    SELECT dataset, count(*) FILTER (WHERE line = '') AS n_blank FROM center_lines GROUP BY dataset
),
center_per_file AS (
    SELECT dataset, count(*) AS k_centers, arg_min(n_fields, line_no) AS d_centers,
           count(DISTINCT n_fields) AS n_dims, min(CAST(parsed AS INTEGER)) AS all_parsed
    FROM centers GROUP BY dataset
),
center_pairs AS (
    SELECT dataset, sum(c * (c - 1) / 2) AS n_equal_pairs FROM (
        SELECT dataset, CASE WHEN parsed THEN CAST(center AS VARCHAR) ELSE line END AS key, count(*) AS c
        FROM centers GROUP BY ALL) GROUP BY dataset
),
center_stats AS (
    SELECT f.dataset, CAST(coalesce(p.k_centers, 0) AS INTEGER) AS k_centers,
        CAST(f.n_blank AS INTEGER) AS n_blank, CAST(p.d_centers AS INTEGER) AS d_centers,
        h.k AS header_k, dims.d AS points_d, CAST(coalesce(q.n_equal_pairs, 0) AS INTEGER) AS n_equal_pairs,
        CASE WHEN f.dataset NOT IN (SELECT dataset FROM point_lines) THEN 'no_points'
             WHEN p.n_dims > 1 OR p.all_parsed = 0 THEN 'ragged'
             WHEN p.d_centers IS DISTINCT FROM dims.d THEN 'dim_mismatch' ELSE 'ok' END AS status
    FROM center_files f LEFT JOIN center_per_file p USING (dataset) LEFT JOIN center_pairs q USING (dataset)
    LEFT JOIN headers h USING (dataset) LEFT JOIN dims USING (dataset)
),
usable_centers AS (
    SELECT c.dataset, c.cluster_id, c.center FROM centers c
    JOIN center_stats s USING (dataset) JOIN point_stats p USING (dataset)
    WHERE s.status = 'ok' AND p.n_valid >= s.k_centers
),
distances AS (
    SELECT p.dataset, p.line_no, c.cluster_id, c.center, p.features,
        list_reduce(list_transform(range(1, len(p.features) + 1), lambda i:
            (p.features[i] - c.center[i]) * (p.features[i] - c.center[i])), lambda a, b: a + b) AS sq_dist
    FROM valid_points p JOIN usable_centers c USING (dataset)
),
nearest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, line_no ORDER BY sq_dist, cluster_id) AS rn
                   FROM distances) WHERE rn = 1
)"""

POINT_FILE_CHECK_SQL = f"""
WITH {POINTS_CTES_SQL}
SELECT dataset, k, total, d, n_valid, n_blank, n_bad, total_matches, status FROM point_stats
"""

POINT_TABLE_LOAD_SQL = f"""
WITH {POINTS_CTES_SQL}
SELECT dataset, line_no, features FROM valid_points
"""

CENTER_FILE_CHECK_SQL = f"""
WITH {POINTS_CTES_SQL}
SELECT dataset, k_centers, n_blank, d_centers, header_k, points_d, n_equal_pairs, status FROM center_stats
"""

SEED_FIRST_K_SQL = f"""
WITH {POINTS_CTES_SQL}
SELECT dataset, CAST(rn - 1 AS INTEGER) AS cluster_id, line_no, features AS center FROM (
    SELECT v.*, s.k, row_number() OVER (PARTITION BY v.dataset ORDER BY v.line_no) AS rn
    FROM valid_points v JOIN point_stats s USING (dataset) WHERE s.status = 'ok')
WHERE rn <= k
"""

CENTER_DISTANCES_SQL = f"""
WITH {POINTS_CTES_SQL}
SELECT dataset, line_no, cluster_id, sq_dist FROM distances
"""

ASSIGN_TO_SAVED_CENTERS_SQL = f"""
WITH {POINTS_CTES_SQL}
SELECT dataset, line_no, cluster_id, sq_dist FROM nearest
"""

KMEANS_ROUND_SQL = f"""
WITH {POINTS_CTES_SQL},
sums AS (
    SELECT dataset, cluster_id, count(*) AS n, avg(features[1]) AS m1, avg(features[2]) AS m2,
           avg(features[3]) AS m3
    FROM nearest GROUP BY dataset, cluster_id
),
moved AS (
    SELECT c.dataset, c.cluster_id, c.center AS old, coalesce(s.n, 0) AS n,
        CASE WHEN coalesce(s.n, 0) > 0 THEN list_slice([s.m1, s.m2, s.m3], 1, len(c.center))
             ELSE c.center END AS center
    FROM usable_centers c LEFT JOIN sums s USING (dataset, cluster_id)
)
SELECT dataset, cluster_id, center, n, n > 0 AND center <> old AS changed,
       bool_or(n > 0 AND center <> old) OVER (PARTITION BY dataset) AS any_changed
FROM moved
"""


# --------------------------------------------------------------------------- text files


def scan_points(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Point files read from text: ``(headers: dataset, k, total; points: dataset, line_no, features)``.

    Each file under ``path`` is one dataset, named by its path.
    """
    lines = scan_line_table(spark, path, "dataset")
    dims = point_dims(lines)
    points = classify_point_lines(lines, dims).filter(F.col("kind") == "valid")
    return headers(lines), points.select("dataset", "line_no", "features")


def scan_centers(spark: SparkSession, path: str) -> DataFrame:
    """Center files read from text (as ``write_centers`` writes them): ``dataset, cluster_id, center``."""
    return parse_centers(scan_line_table(spark, path, "dataset")).select(
        "dataset", "cluster_id", "center", "parsed"
    )
