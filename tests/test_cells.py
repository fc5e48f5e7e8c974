"""Nearest centers by cells against comparing every point with every center."""

import numpy as np
import pyarrow as pa
import pytest

from cohortkit.operators import cells
from cohortkit.operators import kmeans as km


def tile_of(points, marks):
    features = pa.array(list(points), pa.list_(pa.float64()))
    table = pa.table({"dataset": ["a"] * len(points), "features": features, "mark": marks})
    return cells._tiles_of(table).to_pylist()[0]


@pytest.mark.parametrize("shift", [0.0, 1e6])
@pytest.mark.parametrize("dim", [1, 2, 3, 5])
def test_cells_count_every_point_for_its_nearest_center(dim, shift):
    rng = np.random.default_rng(dim)
    for n in (1, 64, 65, 1000, 5000):
        # Quarters, so that many points repeat and many lie equally far from two centers.
        points = np.round(rng.normal(scale=20, size=(n, dim)) * 4) / 4 + shift
        marks = rng.integers(0, 2**40, n)
        tile = tile_of(points, marks)
        for k in (1, 2, 9):
            centers = points[rng.integers(0, n, k)]
            best = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            tallies, sums = np.zeros((k, 2), np.int64), np.zeros((k, dim))
            cells.add_nearest(tile, centers, tallies, sums)
            for i in range(k):
                assert tallies[i].tolist() == [(best == i).sum(), marks[best == i].sum()]
                assert sums[i].tolist() == points[best == i].sum(axis=0).tolist()


def test_most_points_are_not_looked_at():
    rng = np.random.default_rng(0)
    points = np.concatenate([rng.normal(size=(10_000, 2)) + middle for middle in ([0, 0], [9, 0], [0, 9])])
    tile = tile_of(points, np.arange(len(points)))
    compared = cells.add_nearest(tile, np.array([[0.0, 0], [9, 0], [0, 9]]), np.zeros((3, 2), np.int64), np.zeros((3, 2)))
    assert compared < len(points) / 20


def test_a_dataset_in_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(cells, "TILE_COORDS", 100)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        rows = [("a" if i % 3 else "b", [float(i), 0.5], i) for i in range(500)]
        points = spark.createDataFrame(rows, "dataset string, features array<double>, mark long").coalesce(1)
        tiles = cells.pack(points).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(tiles) > 4
    marks = {name: [m for t in tiles if t.dataset == name for m in np.frombuffer(t.marks, np.int64)] for name in "ab"}
    assert sorted(marks["a"] + marks["b"]) == list(range(500)) and all(m % 3 == 0 for m in marks["b"])


def test_tasks_get_few_tiles(spark, monkeypatch):
    monkeypatch.setattr(km, "TASK_BYTES", 100)
    tiles = spark.range(50).coalesce(1).selectExpr("id", "cast(repeat('x', 100) AS binary) AS points")
    dealt = km._dealt(tiles)
    assert dealt.rdd.getNumPartitions() == 50
    assert dealt.count() == 50
