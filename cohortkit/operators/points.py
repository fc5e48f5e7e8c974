"""Point files and center files for clustering.

A point file (``dataset``) has a header ``k,total`` on line 0 and one point per later line,
``x,y`` or ``x,y,z``. Its dimension ``d`` is the most frequent comma-field count among its
nonempty point lines (ties: the smaller). A point is valid when it has exactly ``d`` fields,
each an ASCII decimal with a finite value and no spaces. A center file lists one center per
nonempty line; the n-th nonempty line (by line_no) is cluster n-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.text import field, is_integer_text
from cohortkit.functions.vectors import comma_fields, is_decimal_vector, to_vector

STATUS_OK = "ok"


def point_dims(point_lines: DataFrame) -> DataFrame:
    """``dataset, d``: the most frequent field count among nonempty point lines (ties: smaller)."""
    counts = (
        point_lines.filter((F.col("line_no") > 0) & (F.col("line") != ""))
        .groupBy("dataset", F.size(comma_fields("line")).alias("n_fields"))
        .agg(F.count("*").alias("n"))
    )
    best = counts.groupBy("dataset").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("n_fields"))).alias("m")
    )
    return best.select("dataset", F.col("m.n_fields").cast("int").alias("d"))


def headers(point_lines: DataFrame) -> DataFrame:
    """``dataset, k, total`` from line 0 (``k,total``); NULLs when it does not parse."""
    h = point_lines.filter(F.col("line_no") == 0)
    fields = comma_fields("line")
    ok = (F.size(fields) == 2) & is_integer_text(field(fields, 0)) & is_integer_text(field(fields, 1))
    k = F.when(ok, field(fields, 0).try_cast("int"))
    total = F.when(ok, field(fields, 1).try_cast("bigint"))
    parsed = k.isNotNull() & total.isNotNull()
    return h.select(
        "dataset",
        F.when(parsed, k).alias("k"),
        F.when(parsed, total).alias("total"),
    )


def classify_point_lines(point_lines: DataFrame, dims: DataFrame) -> DataFrame:
    """Point lines (line_no > 0) with ``kind``: 'blank', 'valid' or 'bad', and ``features``."""
    fields = comma_fields("line")
    lines = point_lines.filter(F.col("line_no") > 0).join(dims, "dataset", "left")
    valid = (F.size(fields) == F.col("d")) & is_decimal_vector(fields)
    kind = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(valid, F.lit("valid"))
        .otherwise(F.lit("bad"))
    )
    return lines.select(
        "dataset",
        "line_no",
        "line",
        kind.alias("kind"),
        F.when(kind == "valid", to_vector(fields)).alias("features"),
    )


def parse_centers(center_lines: DataFrame) -> DataFrame:
    """Center lines: ``dataset, line_no, cluster_id, n_fields, parsed, center`` for nonempty lines.

    cluster_id numbers the nonempty lines of each file in line_no order. A center file holds
    one line per center, so each window partition is the size of one model.
    """
    nonempty = center_lines.filter(F.col("line") != "")
    fields = comma_fields("line")
    w = Window.partitionBy("dataset").orderBy("line_no")
    ok = is_decimal_vector(fields)
    return nonempty.select(
        "dataset",
        "line_no",
        (F.row_number().over(w) - 1).cast("int").alias("cluster_id"),
        F.size(fields).cast("int").alias("n_fields"),
        ok.alias("parsed"),
        F.when(ok, to_vector(fields)).alias("center"),
        "line",
    )


def center_file_stats(center_lines: DataFrame, point_lines: DataFrame) -> DataFrame:
    """One row per center file: count and dimension of centers, blanks, fit to its points."""
    centers = parse_centers(center_lines)
    per_file = centers.groupBy("dataset").agg(
        F.count("*").cast("int").alias("k_centers"),
        F.min_by("n_fields", "line_no").alias("d_centers"),
        F.countDistinct("n_fields").alias("n_dims"),
        F.min(F.col("parsed").cast("int")).alias("all_parsed"),
    )
    blanks = center_lines.groupBy("dataset").agg(
        F.sum((F.col("line") == "").cast("int")).cast("int").alias("n_blank")
    )
    # Centers with identical coordinates (compared as numbers when they parse).
    same = centers.groupBy(
        "dataset", F.coalesce(F.col("center").cast("string"), F.col("line")).alias("key")
    ).agg(F.count("*").alias("c"))
    pairs = same.groupBy("dataset").agg(
        F.sum(F.col("c") * (F.col("c") - 1) / 2).cast("int").alias("n_equal_pairs")
    )
    point_sets = point_lines.select("dataset").distinct().withColumn("has_points", F.lit(True))
    stats = (
        blanks.join(per_file, "dataset", "left")
        .join(pairs, "dataset", "left")
        .join(headers(point_lines).select("dataset", F.col("k").alias("header_k")), "dataset", "left")
        .join(point_dims(point_lines).select("dataset", F.col("d").alias("points_d")), "dataset", "left")
        .join(point_sets, "dataset", "left")
        .fillna(0, subset=["k_centers", "n_equal_pairs"])
    )
    status = (
        F.when(F.col("has_points").isNull(), F.lit("no_points"))
        .when((F.col("n_dims") > 1) | (F.col("all_parsed") == 0), F.lit("ragged"))
        .when(~F.col("d_centers").eqNullSafe(F.col("points_d")), F.lit("dim_mismatch"))
        .otherwise(F.lit(STATUS_OK))
    )
    return stats.select(
        "dataset",
        "k_centers",
        "n_blank",
        F.col("d_centers").cast("int").alias("d_centers"),
        "header_k",
        "points_d",
        "n_equal_pairs",
        status.alias("status"),
    )
