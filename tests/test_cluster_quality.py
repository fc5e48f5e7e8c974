"""Seeds, separation and agreement of clusterings, against brute force on small made-up points."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.plusplus import seed_plus_plus
from cohortkit.plans import cluster_quality as Q
from tests import plain_kmeans as ref

FIELDS = "dataset string, line_no bigint, line string"


@pytest.fixture(scope="module")
def files():
    rng = np.random.default_rng(8)
    blobs = np.concatenate([rng.integers(-9, 9, (25, 2)) + c for c in ((0, 0), (60, 5), (15, 70))]).tolist()
    files = {
        "blobs": ["3,75", *(f"{x},{y}" for x, y in blobs)],
        "equal": ["3,5", "4,4", "4,4", "4,4", "4,4"],
        "pair": ["2,3", "0,0,0", "0,0,1", "9,9,9"],
        "single": ["1,2", "1,1", "2,2"],
        "few": ["9,2", "1,1", "2,2"],
    }
    return {name: [(name, i, line) for i, line in enumerate(lines)] for name, lines in files.items()}


@pytest.fixture(scope="module")
def tables(spark, files):
    centers = {"blobs": ["0,0", "10,10", "60,60", "-50,-50"], "pair": ["0,0,0", "9,9,9"], "few": ["1,1"]}
    rows = [(name, i, line) for name, lines in centers.items() for i, line in enumerate(lines)]
    return {
        "point_lines": spark.createDataFrame([row for rows in files.values() for row in rows], FIELDS),
        "center_lines": spark.createDataFrame(rows, FIELDS),
    }


def parsed(files):
    return ref.parse_files([row for rows in files.values() for row in rows])


def test_far_seeds(spark, files, tables):
    found = {}
    for row in Q.kmeans_seed_plus_plus(spark, tables).collect():
        found.setdefault(row.dataset, {})[row.cluster_id] = row
    assert set(found) == {"blobs", "equal", "pair", "single"}
    for name, rows in found.items():
        points = parsed(files)[name]["pts"]
        k = parsed(files)[name]["k"]
        lines = [rows[i].seed_line_no for i in range(k)]
        assert len(rows) == len(set(lines)) == k
        for start, cost in ((lines, rows[0].cost), ([line for line, _ in points[:k]], rows[0].first_cost)):
            centers, sizes, *_ = ref.lloyd(points, [dict(points)[line] for line in start])
            best = sum(min(ref.sq_dist(p, c) for c in centers) for _, p in points)
            assert cost == pytest.approx(best, abs=1e-9)
            if start is lines:
                assert [rows[i].n for i in range(k)] == sizes
                assert np.allclose([rows[i].center for i in range(k)], centers)
    assert found["blobs"][0].cost <= found["blobs"][0].first_cost


def test_draws_follow_weights_and_not_partitions(spark):
    """Of three places, one near the first seed and one far from it, the far one is drawn by its weight."""
    rows = [(f"d{i}", j, [x, 0.0]) for i in range(400) for j, x in enumerate((0.0, 1.0, 3.0))]
    points = spark.createDataFrame(rows, "dataset string, line_no bigint, features array<double>")
    wants = points.select("dataset").distinct().withColumn("k", F.lit(2))
    drawn = [sorted(map(tuple, seed_plus_plus(points.repartition(n), wants, seed=3).collect())) for n in (1, 7)]
    assert drawn[0] == drawn[1]
    picks = {}
    for dataset, cluster, _, center in drawn[0]:
        picks.setdefault(dataset, {})[cluster] = center[0]
    firsts = Counter(p[0] for p in picks.values())
    assert all(abs(n - 400 / 3) < 45 for n in firsts.values())
    second = Counter(p[1] for p in picks.values() if p[0] == 0.0)
    assert abs(second[3.0] / firsts[0.0] - 0.9) < 0.1  # squared distances 1 and 9


def test_silhouette_matches_all_pairs(spark, files, tables):
    moved = tables["point_lines"].withColumn(
        "line",
        F.when(F.col("line_no") == 0, F.col("line")).otherwise(
            F.array_join(F.transform(F.split("line", ","), lambda x: (x.cast("double") + 1e6).cast("decimal(20,1)").cast("string")), ",")
        ),
    )
    found = {(r.dataset, r.cluster_id): r for r in Q.kmeans_silhouette(spark, tables).collect()}
    again = {(r.dataset, r.cluster_id): r for r in Q.kmeans_silhouette(spark, {"point_lines": moved}).collect()}
    expected = {}
    for name in ("blobs", "pair"):
        points, k = parsed(files)[name]["pts"], parsed(files)[name]["k"]
        centers, *_ = ref.lloyd(points, [p for _, p in points[:k]])
        groups = {}
        for _, p in points:
            groups.setdefault(ref.nearest(p, centers), []).append(p)
        values = {}
        for own, members in groups.items():
            for at, p in enumerate(members):
                a = [ref.sq_dist(p, q) for i, q in enumerate(members) if i != at]
                b = min(np.mean([ref.sq_dist(p, q) for q in others]) for other, others in groups.items() if other != own)
                a = np.mean(a) if a else None
                values.setdefault(own, []).append(0.0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
        whole = np.mean([v for each in values.values() for v in each])
        expected |= {(name, c): (len(v), np.mean(v), whole) for c, v in values.items()}
    assert set(found) == set(again) == set(expected)
    for key, (n, value, whole) in expected.items():
        for row in (found[key], again[key]):
            assert row.n == n and row.silhouette == pytest.approx(value, abs=1e-8)
            assert row.dataset_silhouette == pytest.approx(whole, abs=1e-8)


def test_agreement_matches_all_pairs(spark, files, tables):
    found = {r.dataset: r for r in Q.kmeans_agreement(spark, tables).collect()}
    assert set(found) == {"blobs", "pair"}
    points = parsed(files)["blobs"]["pts"]
    labels = []
    for start in ([p for _, p in points[:3]], [[0, 0], [10, 10], [60, 60], [-50, -50]]):
        centers, *_ = ref.lloyd(points, start)
        labels.append([ref.nearest(p, centers) for _, p in points])
    pairs = Counter((a[0] == b[0], a[1] == b[1]) for a, b in combinations(zip(*labels), 2))
    row = found["blobs"]
    assert (row.n_both, row.n_first, row.n_saved, row.n_neither) == (
        pairs[True, True], pairs[True, False], pairs[False, True], pairs[False, False])
    assert found["pair"].adjusted_rand == 1.0 and -1 <= row.adjusted_rand <= 1


def plain_mixture(points, labels, rounds):
    """Expectation maximisation written from its definition."""
    ids = sorted(set(labels))
    shares = np.array([[float(label == i) for i in ids] for label in labels])
    for _ in range(rounds + 1):
        weights = shares.mean(axis=0)
        centers = [shares[:, j] @ points / shares[:, j].sum() for j in range(len(ids))]
        spreads = [
            (shares[:, j, None] * (points - c)).T @ (points - c) / shares[:, j].sum() + np.eye(points.shape[1])
            for j, c in enumerate(centers)
        ]
        dense = np.array([
            w * np.exp(-0.5 * np.sum((points - c) @ np.linalg.inv(s) * (points - c), axis=1)) / np.sqrt(np.linalg.det(2 * np.pi * s))
            for w, c, s in zip(weights, centers, spreads)
        ]).T
        shares = dense / dense.sum(axis=1, keepdims=True)
    return ids, weights, centers, spreads, np.log(dense.sum(axis=1)).mean()


def test_mixture_matches_its_definition(spark, files, tables):
    found = {(r.dataset, r.cluster_id): r for r in Q.mixture_clusters(spark, tables, rounds=5).collect()}
    assert {name for name, _ in found} == {"blobs", "equal", "pair", "single"}
    points = parsed(files)["blobs"]["pts"]
    centers, *_ = ref.lloyd(points, [p for _, p in points[:3]])
    labels = [ref.nearest(p, centers) for _, p in points]
    ids, *parts, fit = plain_mixture(np.array([p for _, p in points]), labels, 5)
    for i, weight, center, spread in zip(ids, *parts):
        row = found["blobs", i]
        assert row.weight == pytest.approx(weight) and np.allclose(row.center, center)
        assert np.allclose(np.reshape(row.covariance, spread.shape), spread) and row.log_likelihood == pytest.approx(fit)
