"""Near-duplicate embeddings by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.components import connected_components
from cohortkit.sources.storage import materialize

#: Leading principal dimensions that carry the grid and the distance bounds.
GRID_DIMS = 8
#: Vectors of one stored tile, and of the smallest interval of the join.
TILE, LEAF = 4096, 128
#: Children of one node of the interval tree.
FANOUT = 8


def unit_rows(flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenated vectors as rows of length 1 in double precision, short ones padded with 0."""
    flat = flat.astype(np.float64)
    if (sizes == sizes[0]).all():
        rows = flat.reshape(len(sizes), sizes[0])
    else:
        rows = np.zeros((len(sizes), sizes.max()))
        rows[np.arange(sizes.max()) < sizes[:, None]] = flat
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _units(column: pa.ListArray) -> np.ndarray:
    return unit_rows(np.asarray(column.flatten()), np.asarray(column.value_lengths()))


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """The ``dims`` directions in which the unit vectors vary most, from all of them.

    Every task sums the outer products of its vectors, Spark adds the sums cell by cell, and the
    driver receives one matrix of (vector size)^2 numbers.
    """

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1))
        for batch in batches:
            if batch.num_rows:
                rows = _units(batch.column(0))
                rows = np.hstack([np.ones((len(rows), 1)), rows])
                size = max(len(total), rows.shape[1])
                grown = np.zeros((size, size))
                grown[: len(total), : len(total)] = total
                grown[: rows.shape[1], : rows.shape[1]] += rows.T @ rows
                total = grown
        i, j = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "total"]
        )

    cells = vectors.select("embedding").mapInArrow(outer, "i int, j int, total double")
    found = cells.groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    moments = np.zeros((1 + found.i.max(),) * 2)
    moments[found.i, found.j] = found.total
    mean = moments[0, 1:] / moments[0, 0]
    _, axes = np.linalg.eigh(moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean))
    return axes[:, ::-1][:, :dims]


def _tiles(distinct: DataFrame, axes: np.ndarray, cell: float) -> DataFrame:
    """Vectors in grid order, packed into numbered tiles that carry the box of their projections."""

    def grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _units(batch.column(2))
                cells = np.floor(units @ axes[: units.shape[1]] / cell).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))],
                    names=["id", "copies", "embedding", "cell"],
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            while held.num_rows >= TILE:
                yield tile(part, number, held.slice(0, TILE))
                number, held = number + 1, held.slice(TILE)
        if held is not None and held.num_rows:
            yield tile(part, number, held)

    def tile(part: int, number: int, table: pa.Table) -> pa.RecordBatch:
        vectors = table.column("embedding").combine_chunks()
        units = _units(vectors)
        shown = units @ axes[: units.shape[1]]
        row = {
            "part": part,
            "number": number,
            "low": shown.min(axis=0).tolist(),
            "high": shown.max(axis=0).tolist(),
            "ids": np.asarray(table.column("id"), np.int64).tobytes(),
            "copies": np.asarray(table.column("copies"), np.int64).tobytes(),
            "sizes": np.asarray(vectors.value_lengths(), np.int32).tobytes(),
            "rows": np.asarray(vectors.flatten(), np.float64).tobytes(),
        }
        return pa.RecordBatch.from_pylist([row], schema=stored)

    stored = pa.schema(
        [("part", pa.int32()), ("number", pa.int32())]
        + [(name, pa.list_(pa.float64())) for name in ("low", "high")]
        + [(name, pa.binary()) for name in ("ids", "copies", "sizes", "rows")]
    )
    ordered = distinct.select("id", "copies", "embedding").mapInArrow(
        grid, "id long, copies long, embedding array<double>, cell array<int>"
    )
    return ordered.orderBy("cell", "id").select("id", "copies", "embedding").mapInArrow(
        pack,
        "part int, number int, low array<double>, high array<double>, ids binary, copies binary, "
        "sizes binary, rows binary",
    )


def _apart(a: str, b: str, dims: int) -> Column:
    """Squared distance that the boxes of ``a`` and ``b`` keep at least."""
    gaps = [
        F.greatest(
            F.lit(0.0), F.col(f"{a}.low")[k] - F.col(f"{b}.high")[k], F.col(f"{b}.low")[k] - F.col(f"{a}.high")[k]
        )
        for k in range(dims)
    ]
    return sum((gap * gap for gap in gaps), F.lit(0.0))


def near_tiles(boxes: DataFrame, nodes: int, dims: int, cut: float) -> DataFrame:
    """Pairs ``a <= b`` of numbered boxes (``node``, ``low``, ``high``) less than ``cut`` apart.

    Neighbours in the sequence share a parent interval with a box around theirs. The search starts
    with the whole sequence and compares only children of parents that are close, so distant
    stretches never meet.
    """
    levels = [boxes]
    while nodes > 1:
        nodes = -(-nodes // FANOUT)
        levels.append(
            levels[-1]
            .groupBy(F.expr(f"node div {FANOUT}").alias("node"))
            .agg(
                F.array(*[F.min(F.col("low")[k]) for k in range(dims)]).alias("low"),
                F.array(*[F.max(F.col("high")[k]) for k in range(dims)]).alias("high"),
            )
        )
    pairs = levels.pop().select(F.col("node").alias("a"), F.col("node").alias("b"))
    while levels:
        children = levels.pop().withColumn("parent", F.expr(f"node div {FANOUT}"))
        pairs = (
            pairs.join(children.alias("x"), F.col("a") == F.col("x.parent"))
            .join(children.alias("y"), F.col("b") == F.col("y.parent"))
            .where((F.col("x.node") <= F.col("y.node")) & (_apart("x", "y", dims) <= cut))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        )
    return pairs


class TileJoin:
    """Links between the vectors of two tiles, or of one tile with itself.

    Sequence intervals are halved down to leaves; two intervals whose boxes are too far apart are
    skipped with all they hold. ``counts`` has the linked partners of every vector, copies
    included, and ``spans`` enough links to connect all that the tiles' links connect.
    """

    def __init__(self, tiles: list[dict], axes: np.ndarray, least: float):
        self.least, self.cut, self.alone = least, 2 - 2 * least + 1e-9, len(tiles) == 1
        self.ids = [np.frombuffer(t["ids"], np.int64) for t in tiles]
        self.copies = [np.frombuffer(t["copies"], np.int64) for t in tiles]
        self.sizes = [np.frombuffer(t["sizes"], np.int32) for t in tiles]
        self.units = [unit_rows(np.frombuffer(t["rows"], np.float64), s) for t, s in zip(tiles, self.sizes)]
        self.mixed = len(np.unique(np.concatenate(self.sizes))) > 1
        self.width = min(u.shape[1] for u in self.units)
        self.starts = [np.arange(0, len(u), LEAF) for u in self.units]
        self.boxes = []
        for units, starts in zip(self.units, self.starts):
            shown = units @ axes[: units.shape[1]]
            self.boxes.append((np.minimum.reduceat(shown, starts), np.maximum.reduceat(shown, starts)))
        self.counts = [np.zeros(len(u), np.int64) for u in self.units]
        self.label = [np.arange(len(self.ids[0])), len(self.ids[0]) + np.arange(len(self.ids[-1]))]
        if self.alone:
            self.label[1] = self.label[0]
        self.spans: list[tuple[int, int]] = []
        self._visit(0, len(self.starts[0]), 0, len(self.starts[-1]))

    def _visit(self, i: int, ii: int, j: int, jj: int) -> None:
        if self.alone and jj <= i:
            return  # the mirrored half
        (low_a, high_a), (low_b, high_b) = self.boxes[0], self.boxes[-1]
        gap = np.maximum(
            low_a[i:ii].min(axis=0) - high_b[j:jj].max(axis=0), low_b[j:jj].min(axis=0) - high_a[i:ii].max(axis=0)
        )
        gap = np.maximum(gap, 0)
        if gap @ gap > self.cut:
            return
        if ii - i == 1 and jj - j == 1:
            self._compare(slice(i * LEAF, ii * LEAF), slice(j * LEAF, jj * LEAF), self.alone and i == j)
            return
        halves = [(i, (i + ii + 1) // 2), ((i + ii + 1) // 2, ii)]
        for x, xx in halves:
            for y, yy in ((j, (j + jj + 1) // 2), ((j + jj + 1) // 2, jj)):
                if x < xx and y < yy:
                    self._visit(x, xx, y, yy)

    def _compare(self, x: slice, y: slice, diagonal: bool) -> None:
        near = self.units[0][x, : self.width] @ self.units[-1][y, : self.width].T >= self.least
        if self.mixed:
            near &= self.sizes[0][x, None] == self.sizes[-1][None, y]
        if diagonal:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        self.counts[0][x] += near @ self.copies[-1][y]
        if not diagonal:
            self.counts[-1][y] += self.copies[0][x] @ near
        left, right = self.label[0], self.label[-1]
        if left[x].min() == left[x].max() == right[y].min() == right[y].max():
            return
        ids = np.concatenate(self.ids)
        for row in np.flatnonzero(near.any(axis=1)):
            for other in np.unique(right[y][near[row]]):
                own = left[x][row]
                if other != own:
                    self.spans.append((int(ids[own]), int(ids[other])))
                    for label in self.label:
                        label[label == other] = own


def linked_vectors(vectors: DataFrame, id_col: str, vector_col: str, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, computed in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept`` (true for
    that smallest id). Vectors that are null, empty or zero or hold a null or non-finite component
    link with nothing, and neither do vectors of different sizes or rows without an id (these have
    no component and are kept). Rows that share an id count as one node. Other columns are ignored.

    Equal vectors are compared once, weighted by their number. The others are sorted by their grid
    cells on the leading principal dimensions and stored as tiles; tiles meet only if their
    boxes are close enough, and inside two tiles the same test skips distant intervals.
    """
    value = F.col(vector_col).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.when(F.col(id_col).isNotNull() & sound, value).alias("embedding"),
    )
    distinct = materialize(
        rows.where("embedding is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "vectors",
    )
    owners = materialize(rows.join(distinct, "embedding", "left").select("vec_id", "id", "copies"), "owners")
    counts, spans = _links(distinct, least)
    copies = owners.where("vec_id <> id").select(F.col("vec_id").alias("a"), F.col("id").alias("b"))
    found = connected_components(copies.union(spans))
    return (
        owners.join(counts, "id", "left")
        .join(found, F.col("vec_id") == F.col("node"), "left")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
    )


def _links(distinct: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Partners of every distinct vector (``id``, ``links``) and spanning links (``a``, ``b``)."""
    axes = principal_axes(distinct, GRID_DIMS)
    dims, cut = axes.shape[1], 2 - 2 * least + 1e-9
    tiles = materialize(_tiles(distinct, axes, max(cut, 1e-6) ** 0.5), "tiles")
    parts, numbers = tiles.agg(F.max("part"), F.max("number")).first()
    parts, numbers = (parts or 0) + 1, (numbers or 0) + 1
    tiles = tiles.withColumn("node", F.col("part").cast("long") * numbers + F.col("number"))
    pairs = near_tiles(tiles.select("node", "low", "high"), parts * numbers, dims, cut)
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("node"))
    dealt = sides.join(tiles.drop("low", "high", "part", "number"), "node")

    def join(table: pa.Table) -> pa.Table:
        joined = TileJoin(table.to_pylist(), axes, least)
        ids = np.concatenate(joined.ids[:1] if joined.alone else joined.ids)
        links = np.concatenate(joined.counts[:1] if joined.alone else joined.counts)
        some = links > 0
        ends = np.array(joined.spans, np.int64).reshape(-1, 2)
        none = [None] * len(ends)
        return pa.table(
            {
                "id": pa.array([*ids[some].tolist(), *ends[:, 0].tolist()], pa.int64()),
                "links": pa.array([*links[some].tolist(), *none], pa.int64()),
                "other": pa.array([None] * int(some.sum()) + ends[:, 1].tolist(), pa.int64()),
            }
        )

    found = materialize(dealt.groupBy("a", "b").applyInArrow(join, "id long, links long, other long"), "pairs")
    counts = found.where("links is not null").groupBy("id").agg(F.sum("links").alias("links"))
    return counts, found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b"))
