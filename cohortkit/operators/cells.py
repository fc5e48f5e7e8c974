"""Points packed into tiles, each with a tree of cells, so that whole cells find their nearest center at once.

A cell knows the box around its points, how many they are and their sum. If one center is the nearest to
every place in the box, the cell counts for that center without a look at its points. Otherwise its two
halves are tried, and only the points of smallest cells between centers are compared one by one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Tasks get this module's functions with their code, so executors don't need the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Points in a smallest cell, at most.
LEAF = 64
# Coordinates that a task gathers before it packs them into tiles.
TILE_COORDS = 524_288
# Distances one task holds at a time.
DISTANCE_BLOCK = 4_194_304
# Share of the squared lengths by which a center has to win a whole cell; far more than their rounding.
MARGIN = 1e-10

TILE_SCHEMA = "dataset string, dim int, points binary, marks binary, boxes binary, tallies binary"


def pack(points: DataFrame) -> DataFrame:
    """Tiles (``TILE_SCHEMA``) of ``points``, which has ``dataset, features, mark``.

    ``mark`` is a whole number whose sum tells one set of points from another. Points stay in their partition.
    """

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, coords = [], 0
        for batch in batches:
            held.append(batch)
            coords += len(batch.column("features").flatten())
            if coords >= TILE_COORDS:
                yield _tiles_of(pa.Table.from_batches(held))
                held, coords = [], 0
        if coords:
            yield _tiles_of(pa.Table.from_batches(held))

    return points.select("dataset", "features", "mark").mapInArrow(tiles, TILE_SCHEMA)


def _tiles_of(table: pa.Table) -> pa.RecordBatch:
    """One tile for every dataset in ``table``."""
    names = table.column("dataset").combine_chunks().dictionary_encode()
    codes = names.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    edges = np.searchsorted(codes[order], np.arange(len(names.dictionary) + 1))
    rows = []
    for code, dataset in enumerate(names.dictionary.to_pylist()):
        part = table.take(pa.array(order[edges[code] : edges[code + 1]]))
        marks = part.column("mark").to_numpy()
        points = part.column("features").combine_chunks().flatten().to_numpy().reshape(len(marks), -1)
        order_in_tree = _tree_order(points)
        points, marks = points[order_in_tree], marks[order_in_tree]
        boxes, tallies = _summaries(points, marks)
        rows.append({
            "dataset": dataset, "dim": points.shape[1], "points": points.tobytes(), "marks": marks.tobytes(),
            "boxes": boxes.tobytes(), "tallies": tallies.tobytes(),
        })
    binary = [(name, pa.binary()) for name in ("points", "marks", "boxes", "tallies")]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([("dataset", pa.string()), ("dim", pa.int32()), *binary]))


def _depth(n: int) -> int:
    """Halvings that leave at most ``LEAF`` of ``n`` points in a cell."""
    return ((n - 1) // LEAF).bit_length()


def _edges(n: int, level: int) -> np.ndarray:
    """Where the cells of a level begin, and ``n``."""
    return np.arange(2**level + 1) * n >> level


def _tree_order(points: np.ndarray) -> np.ndarray:
    """An order in which the cells of every level are runs of points, halved across their widest side."""
    n = len(points)
    order = np.arange(n)
    for level in range(_depth(n)):
        edges, part = _edges(n, level), points[order]
        sides = np.maximum.reduceat(part, edges[:-1]) - np.minimum.reduceat(part, edges[:-1])
        cell = np.repeat(np.arange(2**level), np.diff(edges))
        order = order[np.lexsort((part[np.arange(n), sides.argmax(axis=1)[cell]], cell))]
    return order


def _summaries(points: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Low corner, high corner and sum of every cell, and its count and sum of marks; cell i has halves 2i+1, 2i+2."""
    depth = _depth(len(points))
    edges = _edges(len(points), depth)
    starts = edges[:-1]
    low, high, total = (f.reduceat(points, starts) for f in (np.minimum, np.maximum, np.add))
    tally = np.stack([np.diff(edges), np.add.reduceat(marks, starts)], axis=1)
    boxes, tallies = [np.stack([low, high, total], axis=1)], [tally]
    for _ in range(depth):
        low, high, total = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), total[::2] + total[1::2]
        tally = tally[::2] + tally[1::2]
        boxes.append(np.stack([low, high, total], axis=1))
        tallies.append(tally)
    return np.concatenate(boxes[::-1]), np.concatenate(tallies[::-1])


def add_nearest(tile: dict, centers: np.ndarray, tallies: np.ndarray, sums: np.ndarray) -> int:
    """Add a tile's points to their nearest centers (ties to the first): count and marks to ``tallies``, and ``sums``.

    Returns how many points were compared one by one.
    """
    k, dim = centers.shape
    points = np.frombuffer(tile["points"]).reshape(-1, dim)
    boxes = np.frombuffer(tile["boxes"]).reshape(-1, 3, dim)
    cell_tallies = np.frombuffer(tile["tallies"], np.int64).reshape(-1, 2)
    depth = _depth(len(points))
    open_cells = np.zeros(1, np.int64)
    for level in range(depth + 1):
        if level:
            open_cells = (2 * open_cells[:, None] + [1, 2]).ravel()
        step = max(1, DISTANCE_BLOCK // k)
        parts = [open_cells[lo : lo + step] for lo in range(0, len(open_cells), step)]
        owner = np.concatenate([_sole_nearest(boxes[part, 0], boxes[part, 1], centers) for part in parts])
        whole = owner >= 0
        np.add.at(tallies, owner[whole], cell_tallies[open_cells[whole]])
        np.add.at(sums, owner[whole], boxes[open_cells[whole], 2])
        open_cells = open_cells[~whole]
        if not len(open_cells):
            return 0
    is_open = np.zeros(2**depth, bool)
    is_open[open_cells - (2**depth - 1)] = True
    chosen = np.repeat(is_open, np.diff(_edges(len(points), depth)))
    points, marks = points[chosen], np.frombuffer(tile["marks"], np.int64)[chosen]
    step = max(1, DISTANCE_BLOCK // k)
    for lo in range(0, len(points), step):
        part = points[lo : lo + step]
        best = _sq_dists(part, centers).argmin(axis=1)
        tallies[:, 0] += np.bincount(best, minlength=k)
        np.add.at(tallies[:, 1], best, marks[lo : lo + step])
        for i in range(dim):
            sums[:, i] += np.bincount(best, weights=part[:, i], minlength=k)
    return len(points)


def _sq_dists(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    dist = np.zeros((len(points), len(centers)))
    for i in range(centers.shape[1]):
        dist += np.subtract.outer(points[:, i], centers[:, i]) ** 2
    return dist


def _sole_nearest(low: np.ndarray, high: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The center that is nearest to every place in a box, or -1 where none surely is.

    Only the center nearest to the middle can be. Another one comes closest to beating it in the corner that
    lies furthest in the direction from the one center to the other.
    """
    best = _sq_dists((low + high) / 2, centers).argmin(axis=1)
    own = centers[best]
    ours, theirs = np.zeros((2, len(low), len(centers)))
    for i in range(centers.shape[1]):
        corner = np.where(centers[:, i] > own[:, i, None], high[:, i, None], low[:, i, None])
        ours += (corner - own[:, i, None]) ** 2
        theirs += (corner - centers[:, i]) ** 2
    size = ((high - low) ** 2).sum(axis=1)[:, None]
    loses = theirs - ours > MARGIN * (theirs + ours + size)
    loses[np.arange(len(low)), best] = True
    return np.where(loses.all(axis=1), best, -1)
