"""Density clusters against plain comparison of all pairs, on small made-up points."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.operators import density
from cohortkit.operators.density import density_clusters
from cohortkit.plans import cluster_quality
from cohortkit.sources.storage import materialize

FIELDS = "dataset string, line_no bigint, features array<double>"


def plain(points: dict[int, list[float]], radius: float, min_points: int) -> dict[int, tuple[bool, int | None]]:
    """``{line_no: (is_core, cluster_id)}`` of one dataset."""
    lines = sorted(points)
    places = np.array([points[i] for i in lines])
    far = ((places[:, None] - places[None]) ** 2).sum(axis=2)
    near = far <= radius * radius
    core = near.sum(axis=1) >= min_points
    cluster = {}
    for start in np.flatnonzero(core):  # in line order, so a cluster is named after its lowest line
        if start in cluster:
            continue
        cluster[start], todo = start, [start]
        while todo:
            for other in np.flatnonzero(near[todo.pop()] & core):
                if other not in cluster:
                    cluster[other] = start
                    todo.append(other)
    found = {}
    for i, line in enumerate(lines):
        closest = min(((far[i, j], cluster[j]) for j in np.flatnonzero(near[i] & core)), default=(0, None))[1]
        own = cluster.get(i, closest)
        found[line] = bool(core[i]), None if own is None else lines[own]
    return found


def labels(df):
    found = {}
    for row in df.collect():
        assert row.line_no not in found.setdefault(row.dataset, {})
        found[row.dataset][row.line_no] = row.is_core, row.cluster_id
    return found


@pytest.fixture(scope="module")
def datasets():
    rng = np.random.default_rng(5)
    ring = np.array([[np.cos(t), np.sin(t)] for t in np.linspace(0, 6.28, 90)])
    sets = {
        "whole": rng.integers(-60, 60, (400, 2)),
        "quarters": rng.integers(-160, 160, (300, 3)) / 4,
        "rings": np.concatenate([ring * 30, ring * 55 + rng.normal(0, 1, ring.shape)]),
        "line": rng.integers(0, 900, (120, 1)),
        # Two full cells whose closest points lie at exactly the radius, and two that miss it by little.
        "touch": [[0, 0]] * 5 + [[-3, 1]] * 3 + [[6, 8]] * 5 + [[100, 0]] * 6 + [[110.25, 0]] * 6,
        "corners": [[x + i / 8, y + j / 8] for x, y in ((0, 0), (12.1, 0), (0, 12.1)) for i in range(20) for j in range(20)],
        # A point between two clusters, equally far from the closest core point of both.
        "between": [[20, 0]] + [[25, 0]] * 4 + [[10, 0]] + [[0, 0]] + [[-5, 0]] * 4,
        "equal": [[-0.0, 4], [0.0, 4], [0, 4], [0, 4], [0, 4]],
        "alone": [[7, 7]],
    }
    return {name: {i + 1: [float(x) for x in p] for i, p in enumerate(found)} for name, found in sets.items()}


@pytest.mark.parametrize("shift", [0.0, -1234567.0])
def test_like_all_pairs(spark, datasets, shift):
    rows = [(name, i, [x + shift for x in p]) for name, points in datasets.items() for i, p in points.items()]
    got = labels(density_clusters(spark.createDataFrame(rows, FIELDS).repartition(5), 10.0, 5))
    assert got.keys() == datasets.keys()
    for name in datasets:
        moved = {i: [x + shift for x in p] for i, p in datasets[name].items()}
        assert got[name] == plain(moved, 10.0, 5), name
    assert {c for _, c in got["touch"].values()} == {1, 14, 20}
    assert got["between"][6] == (False, 1)


def test_neighbouring_cells_of_a_cluster_are_not_all_paired(spark, monkeypatch):
    points = np.random.default_rng(3).integers(-40, 40, (4000, 3)).astype(float)
    rows = [("cloud", i, p) for i, p in enumerate(points.tolist())]
    stored = []

    def counted(df, name):
        table = materialize(df, name)
        stored.append(table.count())
        return table

    monkeypatch.setattr(density, "materialize", counted)
    got = labels(density_clusters(spark.createDataFrame(rows, FIELDS), 10.0, 5))["cloud"]
    assert got == plain(dict(enumerate(points.tolist())), 10.0, 5)
    assert max(stored) <= len(rows)


def test_no_points(spark):
    assert density_clusters(spark.createDataFrame([], FIELDS), 10.0, 5).collect() == []


def test_point_files_with_bad_headers_count(spark):
    lines = ["no header", "1,1", "1,2", "", "2,1", "x,1", "2,2", "3,3", "90,90"]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "dataset string, line_no bigint, line string")
    got = labels(cluster_quality.density_clusters(spark, {"point_lines": table}))["f"]
    assert got == {i: (True, 1) for i in (1, 2, 4, 6, 7)} | {8: (False, None)}
