"""Clusters of any shape and number, found by density, over many datasets at once.

A point is *core* if at least ``min_points`` points lie within ``radius`` of it, itself included. Core points
within the radius of each other share a cluster, and other points join the closest core point within it.

Equal points are one *place* with a count. Places fall into cells so small that all points of a cell are near
each other. So a cell with ``min_points`` points is core as a whole, only the few places of thinner cells
look at their surroundings, and clusters are connected components of cells. Cells side by side are linked first,
by one point of each. That joins most of a cluster, and only cells of different groups are then compared closely:
by ever smaller parts of them, as long as the distance between these leaves it open and the groups are still apart.
However many points a cell holds, its points are never paired with each other.

Points and cells meet their neighbours in blocks wider than the search, so each is copied into few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.vectors import sq_dist_sql
from cohortkit.operators.components import connected_components
from cohortkit.sources.storage import materialize

# Cells are this share smaller, and searches this share wider, than needed, so that rounding loses no pair.
MARGIN = 1e-6
# Halvings of a cell after which its parts are smaller than the rounding of a distance.
MAX_HALVINGS = 45
# Cells along the side of a block in which cells meet.
BLOCK_CELLS = 4


def density_clusters(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Label ``points`` (``dataset, line_no, features``): ``dataset, line_no, is_core, cluster_id``.

    A cluster is named after the lowest ``line_no`` of its core points; points in none have a null
    ``cluster_id``. A point as close to the core points of several clusters joins the lowest of these.

    The number of cells around a point grows steeply with the dimension, so this is for points with few
    coordinates. Coordinates may be up to a billion times the radius.
    """
    places = materialize(_places(points, radius, min_points), "density-places")
    thin = places.where(~F.col("full"))
    around = _near(thin, places.select("dataset", F.col("features").alias("other"), "n"), radius)
    dense = around.groupBy("dataset", "features").agg(F.sum("n").alias("n_near")).where(F.col("n_near") >= min_points)
    judged = places.join(dense, ["dataset", "features"], "left").select(
        *[c for c in places.columns if c != "full"], (F.col("full") | F.col("n_near").isNotNull()).alias("is_core")
    )
    judged = materialize(judged, "density-cores")
    core = materialize(_clustered(judged.where("is_core"), radius), "density-clusters")

    others = core.select("dataset", F.col("features").alias("other"), "cluster_id")
    edge = _near(judged.where(~F.col("is_core")), others, radius).groupBy("dataset", "features").agg(
        F.min(F.struct("sq_dist", "cluster_id"))["cluster_id"].alias("cluster_id")
    )
    labels = core.select("dataset", "features", F.lit(True).alias("is_core"), "cluster_id").unionByName(
        edge.withColumn("is_core", F.lit(False))
    )
    return points.join(labels, ["dataset", "features"], "left").select(
        "dataset", "line_no", F.coalesce("is_core", F.lit(False)).alias("is_core"), "cluster_id"
    )


def _places(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Distinct points with their count, first line and cell, and whether the cell alone makes them core."""
    side = F.lit(radius * (1 - MARGIN)) / F.sqrt(F.size("features"))
    places = (
        points.groupBy("dataset", "features")
        .agg(F.count("*").alias("n"), F.min("line_no").alias("line_no"))
        .withColumn("side", side)
        .withColumn("cell", F.expr("transform(features, x -> floor(x / side))"))
    )
    full = places.groupBy("dataset", "cell").agg(F.sum("n").alias("in_cell")).where(F.col("in_cell") >= min_points)
    return places.join(full, ["dataset", "cell"], "left").withColumn("full", F.col("in_cell").isNotNull()).drop("in_cell")


def _grid(vector: str, low: str, high: str) -> Column:
    """Every cell whose coordinates lie between ``low`` and ``high``, SQL over a coordinate ``x`` of ``vector``."""
    return F.expr(
        f"aggregate({vector}, array(cast(array() as array<bigint>)), (cells, x) -> "
        f"flatten(transform(cells, c -> transform(sequence({low}, {high}), v -> concat(c, array(v))))))"
    )


def _near(places: DataFrame, others: DataFrame, radius: float) -> DataFrame:
    """Pairs of ``places`` and ``others`` (``dataset, other, ...``) within the radius, with ``sq_dist``."""
    reach, width = radius * (1 + MARGIN), 2 * radius
    blocks = _grid("features", f"floor((x - {reach!r}D) / {width!r}D)", f"floor((x + {reach!r}D) / {width!r}D)")
    return (
        places.select("dataset", "features", F.explode(blocks).alias("block"))
        .join(others.withColumn("block", F.expr(f"transform(other, x -> floor(x / {width!r}D))")), ["dataset", "block"])
        .where(_beside("features", "other", f"{reach!r}D"))
        .withColumn("sq_dist", F.expr(sq_dist_sql("features", "other")))
        .where(F.col("sq_dist") <= radius * radius)
    )


def _beside(a: str, b: str, reach: str) -> Column:
    """Whether the first two coordinates differ by at most ``reach``; spares most pairs the full distance."""
    first, second = (f"abs(get({a}, {i}) - get({b}, {i})) <= {reach}" for i in (0, 1))
    return F.expr(f"{first} and coalesce({second}, true)")


# --------------------------------------------------------------------------- links between cells


def _clustered(core: DataFrame, radius: float) -> DataFrame:
    """Core places with their ``cluster_id``."""
    cells = materialize(
        core.groupBy("dataset", "cell").agg(F.min("line_no").alias("first_line"), F.min("features").alias("place")),
        "density-cells",
    )
    next_cells = F.expr("transform(cell, (c, i) -> transform(cell, (x, j) -> if(i = j, x + 1, x)))")
    ahead = cells.select(
        "dataset", F.col("first_line").alias("a"), F.col("place").alias("a_place"), F.explode(next_cells).alias("cell")
    )
    beside = (
        ahead.join(cells, ["dataset", "cell"])
        .where(F.expr(sq_dist_sql("a_place", "place")) <= radius * radius)
        .select("dataset", "a", F.col("first_line").alias("b"))
    )
    cells = _merged(cells.select("dataset", "cell", F.col("first_line").alias("group")), "group", _groups(beside))
    core = materialize(core.join(cells, ["dataset", "cell"]), "density-groups")
    return _merged(core, "group", _close_groups(core, radius)).select(
        "dataset", "features", F.col("group").alias("cluster_id")
    )


def _groups(links: DataFrame) -> DataFrame:
    """Every line that ``links`` (``dataset, a, b``) connect to a lower one: ``dataset, line, lowest``."""
    named = [F.struct("dataset", F.col(end).alias("line")).alias(end) for end in ("a", "b")]
    return connected_components(links.select(*named)).select(
        "node.dataset", "node.line", F.col("component.line").alias("lowest")
    )


def _merged(rows: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """``rows`` with the lines in ``column`` replaced by the lowest ones of their groups."""
    return (
        rows.join(groups.withColumnRenamed("line", column), ["dataset", column], "left")
        .withColumn(column, F.coalesce("lowest", column))
        .drop("lowest")
    )


def _parts(core: DataFrame, halvings: int) -> DataFrame:
    """The parts of all cells after some halvings of their sides, each with one of its places."""
    part = F.expr(f"transform(features, x -> floor(x / side * {2.0 ** halvings!r}D))")
    return core.groupBy("dataset", "group", "side", part.alias("part")).agg(
        F.min("features").alias("place"), (F.min("features") == F.max("features")).alias("single")
    )


def _close_groups(core: DataFrame, radius: float) -> DataFrame:
    """Groups of cells with core points near each other, as ``_groups`` gives them."""
    parts = _parts(core, 0)
    step = f"cast(floor(sqrt(size(part)) * {1 + 2 * MARGIN!r}D) + 1 as bigint)"
    block = f"floor({{}} / {BLOCK_CELLS})"
    around = _grid("part", block.format(f"(x - {step})"), block.format(f"(x + {step})"))
    ahead = parts.select(
        "dataset", "side", F.col("group").alias("a_group"), _end("a"), F.expr(step).alias("step"),
        F.explode(around).alias("block"),
    )
    own = F.expr(f"transform(part, x -> {block.format('x')})").alias("block")
    pairs = (
        ahead.join(parts.select("dataset", F.col("group").alias("b_group"), _end("b"), own), ["dataset", "block"])
        .where("a_group < b_group")
        .where(_beside("a.part", "b.part", "step"))
        .drop("block", "step")
    )
    links = groups = None
    for halvings in range(1, MAX_HALVINGS + 2):
        compared = materialize(_compared(pairs, radius, halvings - 1), "density-pairs")
        near = compared.where("near").select("dataset", F.col("a_group").alias("a"), F.col("b_group").alias("b")).distinct()
        if groups is None or not near.isEmpty():
            links = near if links is None else links.unionByName(near)
            groups = _groups(links)
        # Groups that are linked, be it through others, need no further look.
        left = compared.where("not near and not (a.single and b.single)")
        for end in ("a_group", "b_group"):
            left = _merged(left, end, groups)
        left = left.where("a_group <> b_group")
        if left.isEmpty():
            break
        inner = _parts(core, halvings).withColumn("parent", F.expr("transform(part, p -> shiftright(p, 1))"))
        pairs = left
        for end in ("a", "b"):
            pairs = (
                pairs.withColumn("parent", F.col(f"{end}.part"))
                .drop(end)
                .join(inner.select("dataset", "parent", _end(end)), ["dataset", "parent"])
                .drop("parent")
            )
    return groups


def _end(name: str) -> Column:
    return F.struct("part", "place", "single").alias(name)


def _compared(pairs: DataFrame, radius: float, halvings: int) -> DataFrame:
    """Pairs of parts that can hold near points, and whether the places they carry are ``near``."""
    gap = "aggregate(zip_with(a.part, b.part, (p, q) -> greatest(abs(p - q) - 1, 0)), 0D, (s, g) -> s + g * g)"
    widest = (radius * (1 + MARGIN) * 2.0**halvings) ** 2
    near = F.expr(sq_dist_sql("a.place", "b.place")) <= radius * radius
    return (
        pairs.where(F.expr(f"{gap} * side * side") <= widest)
        .withColumn("near", near)
        .where("near or not (a.single and b.single)")
    )
