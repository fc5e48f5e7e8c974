"""Clustering jobs: hand-made point files, a plain-Python k-means, and the expected-result SQL."""

from __future__ import annotations

import random

import pytest

from cohortkit.operators import kmeans as km
from cohortkit.plans import clustering as C
from tests import plain_kmeans as ref
from tests.conftest import assert_matches_sql, duck, rows_of


def write_points(spark, folder, files, centers=None):
    """Write point files ({dataset: [lines]}) and center files as line tables under folder."""
    rows = [(ds, i, line) for ds, lines in files.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "dataset string, line_no bigint, line string").write.parquet(
        f"{folder}/point_lines.parquet"
    )
    crow = [(ds, i, line) for ds, lines in (centers or {}).items() for i, line in enumerate(lines)]
    spark.createDataFrame(crow, "dataset string, line_no bigint, line string").write.parquet(
        f"{folder}/center_lines.parquet"
    )
    return folder


@pytest.fixture
def tiny(spark, tmp_path):
    files = {
        "f5": ["2,6", "0,0", "0,2", "2,0", "10,10", "10,12", "12,10"],
        "wrong_total": ["2,99", "0,0", "0,2", "2,0", "10,10", "10,12", "12,10"],
        "equal_seeds": ["2,3", "0,0", "0,0", "6,0"],
        "header_point": ["2,3", "0,0", "2,3", "5,5"],
        "three_d": ["1,2", "0,0,0", "2,4,6"],
        "too_few": ["3,2", "1,1", "2,2"],
        "bad_header": ["x,2", "1,1", "2,2"],
        "k_zero": ["0,2", "1,1", "2,2"],
        "dirty": ["1,5", "", "1,2,", "NaN,1", "1, 2", "x", "3,4", "5,6", ""],
    }
    centers = {"f5": ["0,0", "0,2", ""], "equal_seeds": ["0,0", "0,0"], "ragged": ["1,2", "1,2,3"]}
    return write_points(spark, str(tmp_path / "data"), files, centers)


def by_key(rows):
    return {(r.dataset, r.cluster_id): r for r in rows}


@pytest.mark.parametrize("max_coords", [km.MAX_BROADCAST_COORDS, 6])
def test_first_seeds_golden(spark, tiny, tmp_path, max_coords, monkeypatch):
    """The small limit makes the runs take turns in several blocks."""
    monkeypatch.setattr(km, "MAX_BROADCAST_COORDS", max_coords)
    out = str(tmp_path / "out")
    got = by_key(C.kmeans_first_seeds(spark, tiny, out).collect())
    assert got[("f5", 0)].center == [2 / 3, 2 / 3] and got[("f5", 1)].center == [32 / 3, 32 / 3]
    assert got[("f5", 0)].iterations == 3 and got[("f5", 0)].converged
    assert got[("wrong_total", 0)].center == got[("f5", 0)].center
    assert got[("equal_seeds", 0)].center == [6.0, 0.0] and got[("equal_seeds", 1)].center == [0.0, 0.0]
    assert got[("equal_seeds", 0)].iterations == 3
    assert got[("header_point", 0)].n + got[("header_point", 1)].n == 3
    assert got[("three_d", 0)].center == [1.0, 2.0, 3.0]
    assert not any(ds in ("too_few", "bad_header", "k_zero") for ds, _ in got)
    assert spark.read.parquet(f"{out}/set_aside").filter("dataset = 'dirty'").count() == 4
    skipped = dict(spark.read.parquet(f"{out}/skipped").collect())
    assert skipped == {"too_few": "too_few_points", "bad_header": "bad_header", "k_zero": "k_invalid"}


def test_trace_and_max_iter(spark, tiny, tmp_path):
    trace = C.kmeans_trace(spark, tiny, str(tmp_path / "t")).filter("dataset = 'f5'").collect()
    rounds = sorted({r["round"] for r in trace})
    assert rounds == [0, 1, 2, 3]
    r1 = {r.cluster_id: r for r in trace if r["round"] == 1}
    assert r1[0].center == [1.0, 0.0] and r1[1].center == [8.0, 8.5]
    assert (r1[0].n, r1[1].n) == (2, 4) and r1[0].changed and r1[1].changed
    seeds = [r for r in trace if r["round"] == 0]
    assert all(r.n is None and r.changed is None for r in seeds)
    t = C.PointTables(spark, tiny)
    seeds = C._as_runs(km.seed_first_k(t.points, t.wants())).filter("dataset = 'f5'")
    once = km.lloyd(t.points, seeds, max_iter=1).final().collect()
    assert {r.cluster_id: r.center for r in once} == {0: [1.0, 0.0], 1: [8.0, 8.5]}
    assert all(r.iterations == 1 and not r.converged for r in once)


def test_point_and_center_checks(spark, tiny):
    stats = {r.dataset: r for r in C.point_file_check(spark, tiny).collect()}
    assert stats["dirty"].d == 2 and stats["dirty"].n_valid == 2 and stats["dirty"].n_blank == 2
    assert stats["dirty"].n_bad == 4 and stats["dirty"].status == "ok"
    assert stats["bad_header"].k is None and stats["bad_header"].status == "bad_header"
    assert stats["f5"].total_matches and not stats["wrong_total"].total_matches
    checks = {r.dataset: r for r in C.center_file_check(spark, tiny).collect()}
    assert checks["f5"].k_centers == 2 and checks["f5"].n_blank == 1 and checks["f5"].status == "ok"
    assert checks["equal_seeds"].n_equal_pairs == 1
    assert checks["ragged"].status == "no_points"


def test_saved_centers_tie_and_round(spark, tiny):
    labels = {(r.dataset, r.line_no): r for r in C.assign_to_saved_centers(spark, tiny).collect()}
    # (6,0) is nearer the first of two equal centers only by the tie rule.
    assert labels[("equal_seeds", 3)].cluster_id == 0 and labels[("equal_seeds", 3)].sq_dist == 36.0
    one = by_key(C.kmeans_round(spark, tiny).collect())
    assert one[("equal_seeds", 1)].n == 0 and not one[("equal_seeds", 1)].changed
    assert one[("equal_seeds", 0)].center == [2.0, 0.0] and one[("equal_seeds", 0)].any_changed


def test_resume_from_saved_centers_matches_full_run(spark, tmp_path):
    files = {"a": ["3,9", "0,0", "1,0", "0,1", "9,9", "9,8", "8,9", "20,0", "21,0", "20,1"]}
    folder = write_points(spark, str(tmp_path / "d1"), files)
    full = by_key(C.kmeans_first_seeds(spark, folder, str(tmp_path / "o1")).collect())
    trace = C.kmeans_trace(spark, folder, str(tmp_path / "o2")).collect()
    after_one = sorted((r.cluster_id, r.center) for r in trace if r["round"] == 1)
    centers = {"a": [",".join(repr(v) for v in c) for _, c in after_one]}
    folder2 = write_points(spark, str(tmp_path / "d2"), files, centers)
    resumed = by_key(C.kmeans_resume(spark, folder2, str(tmp_path / "o3")).collect())
    assert {k: r.center for k, r in resumed.items()} == {k: r.center for k, r in full.items()}


def test_matches_plain_python_kmeans(spark, sf_small, tmp_path):
    files = ref.parse_files(duck(sf_small).execute("SELECT dataset, line_no, line FROM point_lines").fetchall())
    got = by_key(C.kmeans_first_seeds(spark, sf_small, str(tmp_path / "o")).collect())
    checked = 0
    for ds, info in files.items():
        k = info["k"]
        if k is None or k < 1 or len(info["pts"]) < k:
            continue
        centers, n, it, conv, _ = ref.lloyd(info["pts"], [p for _, p in info["pts"][:k]])
        for j in range(k):
            r = got[(ds, j)]
            assert r.center == pytest.approx(centers[j], rel=1e-12)
            assert (r.n, r.iterations, r.converged) == (n[j], it, conv)
        checked += 1
    assert checked > 0


def test_random_seeds_reach_a_fixed_point(spark, tiny, tmp_path):
    t = C.PointTables(spark, tiny)
    seeds = km.seed_random_k(t.points, t.wants(), seed=3).collect()
    per_ds = {}
    for r in seeds:
        per_ds.setdefault(r.dataset, []).append(r)
    for ds, rows in per_ds.items():
        assert sorted(r.cluster_id for r in rows) == list(range(len(rows)))
        assert len({r.line_no for r in rows}) == len(rows)
    again = km.seed_random_k(t.points, t.wants(), seed=3).collect()
    assert sorted(map(tuple, seeds)) == sorted(map(tuple, again))
    final = C.kmeans_random_seeds(spark, tiny, str(tmp_path / "r")).collect()
    pts = {}
    for r in t.points.collect():
        pts.setdefault(r.dataset, []).append(r.features)
    for ds in {r.dataset for r in final}:
        rows = sorted((r for r in final if r.dataset == ds), key=lambda r: r.cluster_id)
        centers = [r.center for r in rows]
        assert sum(r.n for r in rows) == len(pts[ds])
        if rows[0].converged:
            groups = {}
            for p in pts[ds]:
                groups.setdefault(ref.nearest(p, centers), []).append(p)
            for j, r in enumerate(rows):
                members = groups.get(j, [])
                assert r.n == len(members)
                if members:
                    assert r.center == pytest.approx([sum(v) / len(members) for v in zip(*members)])


def test_elbow_k1_is_the_mean(spark, tiny, tmp_path):
    rows = {(r.dataset, r.k): r for r in C.kmeans_elbow(spark, tiny, str(tmp_path / "e")).collect()}
    pts = [[0, 0], [0, 2], [2, 0], [10, 10], [10, 12], [12, 10]]
    mean = [sum(v) / 6 for v in zip(*pts)]
    assert rows[("f5", 1)].cost == pytest.approx(sum(ref.sq_dist(p, mean) for p in pts))
    assert ("f5", 6) in rows and ("f5", 7) not in rows
    assert not any(ds == "bad_header" for ds, _ in rows)


def test_tolerance_never_needs_more_rounds(spark, sf_small, tmp_path):
    exact = {r.dataset: r.iterations for r in C.kmeans_first_seeds(spark, sf_small, str(tmp_path / "a")).collect()}
    loose = {r.dataset: r.iterations for r in C.kmeans_tolerance(spark, sf_small, str(tmp_path / "b")).collect()}
    assert loose.keys() == exact.keys()
    assert all(loose[d] <= exact[d] for d in exact)


def test_report_and_outliers_agree(spark, sf_small, tmp_path):
    report = C.kmeans_cluster_report(spark, sf_small, str(tmp_path / "a")).collect()
    labels = C.kmeans_labels(spark, sf_small, str(tmp_path / "b")).collect()
    final = by_key(C.kmeans_first_seeds(spark, sf_small, str(tmp_path / "c")).collect())
    for r in report:
        assert r.n == final[(r.dataset, r.cluster_id)].n
    assert len(labels) == sum(r.n for r in report)
    outliers = C.kmeans_outliers(spark, sf_small, str(tmp_path / "d")).collect()
    m = {(r.dataset, r.cluster_id): r.sse / r.n for r in report if r.sse > 0}
    for o in outliers:
        assert o.sq_dist > 9 * m[(o.dataset, o.cluster_id)] * (1 - 1e-12)


def test_all_points_pooled(spark, tiny, tmp_path):
    rows = C.kmeans_all_points(spark, tiny, str(tmp_path / "p")).collect()
    assert sorted(r.cluster_id for r in rows) == list(range(8))
    t = C.PointTables(spark, tiny)
    n2 = t.points.join(t.dims.filter("d = 2"), "dataset").count()
    assert sum(r.n for r in rows) == n2


@pytest.mark.parametrize("name", [
    "point_file_check", "point_table_load", "center_file_check", "seed_first_k",
    "center_distances", "assign_to_saved_centers", "kmeans_round",
])
def test_matches_expected_sql(spark, sf_small, name):
    assert_matches_sql(getattr(C, name)(spark, sf_small), getattr(C, name.upper() + "_SQL"), sf_small)


def test_step_operators_match_a_round_of_the_loop(spark):
    pts = spark.createDataFrame(
        [("d", i, v) for i, v in enumerate([[0.0, 0.0], [0.0, 2.0], [2.0, 0.0], [10.0, 10.0], [10.0, 12.0], [12.0, 10.0]])],
        "dataset string, line_no bigint, features array<double>",
    )
    seeds = spark.createDataFrame(
        [("r", "d", 0, [0.0, 0.0]), ("r", "d", 1, [0.0, 2.0]), ("r", "d", 2, [100.0, 100.0])],
        "run string, dataset string, cluster_id int, center array<double>",
    )
    assigned = km.assign(pts, seeds, 6)
    changes = km.center_changes(seeds.select("run", "cluster_id", "center"), km.cluster_means(assigned))
    got = {r.cluster_id: (r.center, r.n, r.changed) for r in changes.collect()}
    assert got == {0: ([1.0, 0.0], 2, True), 1: ([8.0, 8.5], 4, True), 2: ([100.0, 100.0], 0, False)}
    assert km.any_changed(changes).first().any_changed
    looped = km.lloyd(pts, seeds, max_iter=1).rounds().filter("round = 1").collect()
    assert {c.cluster_id: (c.center, c.n, c.changed) for c in looped} == got


def test_pooled_and_elbow_match_plain_python(spark, sf_small, tmp_path):
    files = ref.parse_files(duck(sf_small).execute("SELECT dataset, line_no, line FROM point_lines").fetchall())
    pooled = [p for ds in sorted(files) if files[ds]["d"] == 2 for _, p in files[ds]["pts"]]
    if len(pooled) >= 8:
        centers, n, it, conv, _ = ref.lloyd(list(enumerate(pooled)), pooled[:8])
        got = {r.cluster_id: r for r in C.kmeans_all_points(spark, sf_small, str(tmp_path / "p")).collect()}
        for j in range(8):
            assert got[j].center == pytest.approx(centers[j], rel=1e-12)
            assert (got[j].n, got[j].iterations, got[j].converged) == (n[j], it, conv)
    elbow = {(r.dataset, r.k): r for r in C.kmeans_elbow(spark, sf_small, str(tmp_path / "e")).collect()}
    for ds, info in files.items():
        if info["k"] is None:
            continue
        for k in range(1, 11):
            if len(info["pts"]) < k:
                continue
            c, _, it, conv, _ = ref.lloyd(info["pts"], [p for _, p in info["pts"][:k]])
            cost = sum(ref.sq_dist(p, c[ref.nearest(p, c)]) for _, p in info["pts"])
            r = elbow[(ds, k)]
            assert (r.iterations, r.converged) == (it, conv)
            assert r.cost == pytest.approx(cost, rel=1e-12)


def test_best_of_restarts_and_sampled_cover_all_points(spark, tiny, tmp_path):
    t = C.PointTables(spark, tiny)
    valid = dict(t.stats.filter("status = 'ok'").select("dataset", "n_valid").collect())
    best = C.kmeans_best_of_restarts(spark, tiny, str(tmp_path / "b"), restarts=3).collect()
    for ds, n_valid in valid.items():
        rows = [r for r in best if r.dataset == ds]
        assert len({r.restart for r in rows}) == 1 and sum(r.n for r in rows) == n_valid
        pts = [r.features for r in t.points.filter(f"dataset = '{ds}'").collect()]
        centers = [r.center for r in sorted(rows, key=lambda r: r.cluster_id)]
        assert rows[0].cost == pytest.approx(sum(ref.sq_dist(p, centers[ref.nearest(p, centers)]) for p in pts))
    sampled = C.kmeans_sampled(spark, tiny, str(tmp_path / "s")).collect()
    for ds, n_valid in valid.items():
        rows = [r for r in sampled if r.dataset == ds]
        assert sum(r.n for r in rows) == n_valid
        assert sum(r.n_sample for r in rows) <= n_valid


@pytest.mark.parametrize("job", [C.kmeans_first_seeds, C.kmeans_resume])
def test_a_repeated_call_returns_the_same_rows(spark, sf_small, out_dir, job):
    first = rows_of(job(spark, sf_small, out_dir).collect())
    assert first and rows_of(job(spark, sf_small, out_dir).collect()) == first


def real_valued(spark, n=100, k=5):
    """Made-up points whose sums round differently in every order, and their first k as seeds."""
    rng = random.Random(5)
    pts = [[rng.gauss(3 * (i % k), 1.1), rng.gauss(i % k, 0.7)] for i in range(n)]
    points = spark.createDataFrame(
        [("d", i, p) for i, p in enumerate(pts)], "dataset string, line_no bigint, features array<double>"
    )
    seeds = spark.createDataFrame(
        [("r", "d", i, pts[i]) for i in range(k)],
        "run string, dataset string, cluster_id int, center array<double>",
    )
    return pts, points, seeds


@pytest.mark.parametrize("partitions", [1, 13])
def test_real_valued_points_do_not_depend_on_partitions(spark, partitions):
    pts, points, seeds = real_valued(spark)
    centers, n, iterations, converged, _ = ref.lloyd(list(enumerate(pts)), pts[:5])
    for r in km.lloyd(points.repartition(partitions), seeds).final().collect():
        assert r.center == pytest.approx(centers[r.cluster_id], rel=1e-12)
        assert (r.n, r.iterations, r.converged) == (n[r.cluster_id], iterations, converged)


def test_a_stopped_run_resumes_to_the_same_rows(spark, tmp_path, monkeypatch):
    _, points, seeds = real_valued(spark)
    whole = rows_of(km.lloyd(points, seeds).rounds().collect())
    folder, commit = str(tmp_path / "runs"), km.KMeansRuns.commit

    def stop_after_round_4(self, block, last_round, states):
        if last_round > 4:
            raise InterruptedError
        commit(self, block, last_round, states)

    monkeypatch.setattr(km.KMeansRuns, "commit", stop_after_round_4)
    with pytest.raises(InterruptedError):
        km.lloyd(points, seeds, folder=folder, seconds_per_commit=0)
    monkeypatch.undo()
    for _ in range(2):
        assert rows_of(km.lloyd(points, seeds, folder=folder).rounds().collect()) == whole


def test_sample_holds_at_least_k_points(spark, tmp_path):
    lines = ["1500,3000"] + [f"{i},{i * i % 997}" for i in range(3000)]
    folder = write_points(spark, str(tmp_path / "data"), {"many": lines})
    rows = C.kmeans_sampled(spark, folder, str(tmp_path / "out")).collect()
    assert len(rows) == 1500 and sum(r.n for r in rows) == 3000
