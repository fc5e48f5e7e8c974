"""Point lines labelled with saved centers, and centers updated online, as lines stream in."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.vectors import comma_fields, is_decimal_vector, nearest, to_vector
from cohortkit.operators.kmeans import center_arrays
from cohortkit.operators.points import parse_centers
from cohortkit.plans.clustering import POINTS_CTES_SQL
from cohortkit.plans.common import job_dir
from cohortkit.sources.storage import materialize
from cohortkit.sources.tables import POINT_LINES, center_lines
from cohortkit.streaming.common import drain, spread_join, stream_table


def _center_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset with a usable center file: ``dataset, d, centers`` (all centers parse, one dimension)."""
    centers = parse_centers(center_lines(spark, data_dir))
    usable = centers.groupBy("dataset").agg(
        F.min(F.col("parsed").cast("int")).alias("ok"),
        F.countDistinct("n_fields").alias("dims"),
        F.min("n_fields").alias("d"),
    ).filter((F.col("ok") == 1) & (F.col("dims") == 1))
    rows = centers.join(usable.select("dataset", "d"), "dataset").select(
        F.col("dataset").alias("run"), "dataset", "cluster_id", "center", "d"
    )
    arrays = center_arrays(rows).join(usable.select("dataset", "d"), "dataset")
    return materialize(arrays.select("dataset", "d", "centers"), "stream-centers")


def _points_against(stream: DataFrame, models: DataFrame) -> DataFrame:
    lines = stream.filter((F.col("line_no") > 0) & (F.col("line") != ""))
    fields = comma_fields("line")
    paired = spread_join(lines, models, "dataset", "line_no")
    valid = (F.size(fields) == F.col("d")) & is_decimal_vector(fields)
    return paired.withColumn("valid", valid).withColumn(
        "features", F.when(F.col("valid"), to_vector(fields))
    )


def point_assign_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label arriving point lines with their nearest saved center of the same dataset.

    Only datasets whose center file parses with one dimension take part, and a point must
    have that dimension. Invalid point lines go to ``<out>/set_aside``. Both sinks are
    exactly-once file sinks. Returns ``dataset, line_no, cluster_id, sq_dist``.
    """
    out = job_dir(spark, out_dir, "point_assign_stream")
    models = _center_models(spark, data_dir)
    checked = _points_against(stream_table(spark, data_dir, POINT_LINES), models)
    best = nearest("features", "centers")
    labels = checked.filter("valid").select(
        "dataset", "line_no", best["cluster_id"].alias("cluster_id"), best["sq_dist"].alias("sq_dist")
    )
    drain(labels.writeStream.format("parquet").option("path", f"{out}/labels"), f"{out}/checkpoints/labels")
    bad = checked.filter(~F.col("valid")).select("dataset", "line_no", "line")
    drain(bad.writeStream.format("parquet").option("path", f"{out}/set_aside"), f"{out}/checkpoints/set_aside")
    return spark.read.parquet(f"{out}/labels").select("dataset", "line_no", "cluster_id", "sq_dist")


POINT_ASSIGN_STREAM_SQL = f"""
WITH {POINTS_CTES_SQL},
models AS (
    SELECT dataset, min(n_fields) AS d FROM centers GROUP BY dataset
    HAVING min(CAST(parsed AS INTEGER)) = 1 AND count(DISTINCT n_fields) = 1
),
stream_points AS (
    SELECT p.dataset, p.line_no, p.features FROM (
        SELECT pl.dataset, pl.line_no, list_transform(f, lambda x: TRY_CAST(x AS DOUBLE)) AS features,
            len(f) = m.d AND list_bool_and(list_transform(f, lambda x:
                regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) AS ok
        FROM pl JOIN models m USING (dataset) WHERE pl.line_no > 0 AND pl.line <> '') p WHERE ok
),
d AS (
    SELECT p.dataset, p.line_no, c.cluster_id,
        list_reduce(list_transform(range(1, len(p.features) + 1), lambda i:
            (p.features[i] - c.center[i]) * (p.features[i] - c.center[i])), lambda a, b: a + b) AS sq_dist
    FROM stream_points p JOIN centers c USING (dataset)
)
SELECT dataset, line_no, cluster_id, sq_dist FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, line_no ORDER BY sq_dist, cluster_id) AS rn FROM d)
WHERE rn = 1
"""


def kmeans_online_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Update saved cluster centers as point lines stream in, one micro-batch at a time.

    Starts from each dataset's saved centers. Every micro-batch assigns its valid points to
    the current centers and moves each center to the running mean of all points it has
    absorbed so far: ``(c * n + sum) / (n + m)``. The centers after each batch are written
    under ``<out>/centers/batch_id=<id>``. A batch starts from the centers of the batch before it,
    so a replayed one absorbs its points once. Returns ``dataset, cluster_id, center,
    n`` (points absorbed).
    """
    out = job_dir(spark, out_dir, "kmeans_online_stream")
    models = _center_models(spark, data_dir)
    start = models.select(
        "dataset",
        F.expr("transform(centers, c -> named_struct('cluster_id', c.cluster_id, 'center', c.center, "
               "'n', cast(0 as bigint)))").alias("centers"),
    )
    start = materialize(start, "online-start")
    max_dim = int(models.agg(F.coalesce(F.max("d"), F.lit(0))).first()[0])
    versions = f"{out}/centers"

    def model_before(batch_id: int | None = None) -> DataFrame:
        """The newest centers, or those that batch ``batch_id`` starts from."""
        try:
            saved = spark.read.parquet(versions)
        except Exception as exc:  # no batch yet: the saved centers
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return start
            raise
        if batch_id is not None:
            saved = saved.filter(F.col("batch_id") < batch_id)
        last = saved.agg(F.max(F.struct("batch_id", "attempt"))).first()[0]
        if last is None:
            return start
        pick = (F.col("batch_id") == last["batch_id"]) & (F.col("attempt") == last["attempt"])
        return saved.filter(pick).select("dataset", "centers")

    def absorb(batch: DataFrame, batch_id: int) -> None:
        model = model_before(batch_id)
        pts = batch.filter("valid").select("dataset", "features")
        paired = pts.join(model.select("dataset", "centers"), "dataset")
        best = nearest("features", "centers")
        sums = paired.select("dataset", best["cluster_id"].alias("cluster_id"), "features").groupBy(
            "dataset", "cluster_id"
        ).agg(
            F.count("*").alias("m"),
            F.array(*[F.sum(F.get("features", i)) for i in range(max_dim)]).alias("s"),
        )
        old = model.select("dataset", F.explode("centers").alias("c")).select(
            "dataset", "c.cluster_id", "c.center", "c.n"
        )
        moved = old.join(sums, ["dataset", "cluster_id"], "left").select(
            "dataset",
            F.struct(
                "cluster_id",
                F.expr(
                    "if(m is null, center, zip_with(center, slice(s, 1, size(center)), "
                    "(c, t) -> (c * n + t) / (n + m)))"
                ).alias("center"),
                (F.col("n") + F.coalesce("m", F.lit(0))).alias("n"),
            ).alias("c"),
        )
        new = moved.groupBy("dataset").agg(F.array_sort(F.collect_list("c")).alias("centers"))
        # A replayed batch writes a second attempt; nothing is overwritten.
        attempt = "a" + uuid.uuid4().hex[:12]
        new.write.mode("errorifexists").parquet(f"{versions}/batch_id={batch_id}/attempt={attempt}")

    stream = _points_against(stream_table(spark, data_dir, POINT_LINES), models.select("dataset", "d"))
    drain(stream.writeStream.foreachBatch(absorb), f"{out}/checkpoints/online")
    return model_before().select("dataset", F.explode("centers").alias("c")).select(
        "dataset", "c.cluster_id", "c.center", "c.n"
    )
