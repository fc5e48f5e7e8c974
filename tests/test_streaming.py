"""Streaming and incremental jobs: agreement with the expected-result SQL, and restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortkit.operators.parsing import valid_score_lines
from cohortkit.plans import scores as S
from cohortkit.sources.tables import score_lines
from cohortkit.streaming import people as SP
from cohortkit.streaming import points as SPt
from cohortkit.streaming import scores as SS
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (SS, "score_line_dedup"), (SS, "team_mean_stream"), (SS, "arrival_hour_counts"),
    (SS, "team_mean_incremental"), (SP, "person_join_stream"), (SPt, "point_assign_stream"),
]


@pytest.mark.parametrize("module,name", CASES)
def test_matches_expected_sql(spark, sf_small, module, name):
    assert_matches_sql(getattr(module, name)(spark, sf_small), getattr(module, name.upper() + "_SQL"), sf_small)


def test_restarted_stream_repeats_nothing(spark, sf_small, out_dir):
    first = rows_of(SP.person_join_stream(spark, sf_small, out_dir).collect())
    again = rows_of(SP.person_join_stream(spark, sf_small, out_dir).collect())
    assert first == again
    teams = rows_of(SS.team_mean_stream(spark, sf_small, out_dir + "-t").collect())
    assert rows_of(SS.team_mean_stream(spark, sf_small, out_dir + "-t").collect()) == teams


def test_incremental_steps_match_the_batch_report(spark, sf_small, out_dir):
    one_by_one = SS.team_mean_incremental(spark, sf_small, out_dir, deliveries_per_step=1)
    got = {r.team: r.mean_score for r in one_by_one.collect()}
    want = {r.team: r.mean_score for r in S.team_mean_report(spark, sf_small).collect()}
    assert got == want
    steps = spark.read.parquet(f"{out_dir}/commits").collect()
    assert all(len(step.seen) == step.step.bit_count() for step in steps)  # merged like the digits of a binary counter
    lines = [spark.read.parquet(table.path).select("file", "line_no") for table in max(steps).seen]
    assert sum(table.count() for table in lines) == valid_score_lines(score_lines(spark, sf_small)).count()
    rerun = SS.team_mean_incremental(spark, sf_small, out_dir, deliveries_per_step=1)
    assert rows_of(rerun.collect()) == rows_of(one_by_one.collect())


def test_a_long_backlog_takes_few_steps(spark, out_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(SS, "STEPS_PER_BACKLOG", 2)
    lines = spark.range(20).selectExpr(
        "concat('scores/2026-01-01/', id, '.txt') AS file", "0L AS line_no", "concat('1 ', id) AS line",
        "timestamp_seconds(id) AS arrived",
    )
    lines.write.parquet(f"{tmp_path}/score_lines.parquet")
    (team,) = SS.team_mean_incremental(spark, str(tmp_path), out_dir).collect()
    assert (team.team, team.n, team.mean_score) == (0, 20, 9.5)
    assert spark.read.parquet(f"{out_dir}/commits").count() == 2


def test_steps_read_the_score_lines_once(spark, out_dir):
    """Lines with nulls, copies and unreadable text, all made up, are parsed once for all steps."""
    rows = [("a.txt", i % 6, f"{i % 6} 5", dt.datetime(2026, 1, 1, i)) for i in range(12)]
    rows += [rows[0], ("b.txt", 0, None, rows[0][3]), (None, None, "1 9", rows[1][3]), ("b.txt", 1, "x", rows[9][3])]
    read = spark.sparkContext.accumulator(0)
    counted = spark.sparkContext.parallelize(rows, 2).map(lambda row: read.add(1) or row)
    lines = spark.createDataFrame(counted, "file string, line_no bigint, line string, arrived timestamp")
    found = SS.team_mean_incremental(spark, {"score_lines": lines}, out_dir, deliveries_per_step=3).collect()
    assert [(r.team, r.n, r.mean_score) for r in found] == [(0, 7, 39 / 7)]
    assert read.value == len(rows)
    bad = [tuple(r) for r in spark.read.parquet(f"{out_dir}/steps/*/quarantine").select("file", "line_no", "line").collect()]
    assert sorted(bad, key=str) == [("b.txt", 0, None), ("b.txt", 1, "x")]


def test_online_centers_absorb_every_valid_point(spark, sf_small, out_dir):
    rows = SPt.kmeans_online_stream(spark, sf_small, out_dir).collect()
    labels = SPt.point_assign_stream(spark, sf_small, out_dir + "-l").collect()
    per_ds = {}
    for r in labels:
        per_ds[r.dataset] = per_ds.get(r.dataset, 0) + 1
    got = {}
    for r in rows:
        got[r.dataset] = got.get(r.dataset, 0) + r.n
    assert got == per_ds


def test_tables_stored_as_folders_stream_whole(spark, sf_small, tmp_path):
    for table in ("score_lines", "person_lines", "address_lines"):
        lines = spark.read.parquet(f"{sf_small}/{table}.parquet")
        lines.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert rows_of(SS.team_mean_stream(spark, str(tmp_path)).collect()) == rows_of(
        SS.team_mean_stream(spark, sf_small).collect()
    )
    assert rows_of(SP.person_join_stream(spark, str(tmp_path)).collect()) == rows_of(
        SP.person_join_stream(spark, sf_small).collect()
    )


@pytest.mark.parametrize("written", ["quarantine", "counted", "teams"])
def test_incremental_job_survives_a_stop_inside_a_step(spark, sf_small, out_dir, written, monkeypatch):
    """Stop the second step after each of its writes, then go on with smaller steps."""
    write, seen = DataFrameWriter.parquet, []

    def stop(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        seen.extend([path] if path.endswith(written) else [])
        if len(seen) == 2:
            raise InterruptedError

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(InterruptedError):
        SS.team_mean_incremental(spark, sf_small, out_dir, deliveries_per_step=2)
    monkeypatch.undo()
    resumed = SS.team_mean_incremental(spark, sf_small, out_dir, deliveries_per_step=1)
    assert_matches_sql(resumed, SS.TEAM_MEAN_INCREMENTAL_SQL, sf_small)


@pytest.mark.parametrize("name,want", [
    ("score_line_dedup", [("a.txt", i, f"{i} 5", 0, 2) for i in range(3)]),
    ("arrival_hour_counts", [(0, 3, 3, 3), (3600, 3, 0, 0)]),
])
def test_lines_seen_earlier_live_in_no_state_store(spark, out_dir, tmp_path, monkeypatch, name, want):
    """Lines that come again in a later run count once, also when every batch is handed over twice."""
    handler = DataStreamWriter.foreachBatch

    def twice(self, absorb):
        return handler(self, lambda batch, batch_id: [absorb(batch, batch_id) for _ in range(2)] and None)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", twice)
    for hour in (1, 0):  # the copy that arrived first is streamed last
        lines = spark.range(3).selectExpr(
            "'a.txt' AS file", "id AS line_no", "concat(id, ' 5') AS line", f"timestamp_seconds({hour} * 3600) AS arrived"
        )
        lines.coalesce(1).write.mode("append").parquet(f"{tmp_path}/score_lines.parquet")
        found = getattr(SS, name)(spark, str(tmp_path), out_dir)
    seconds = [F.unix_timestamp(c).alias(c) if kind == "timestamp" else c for c, kind in found.dtypes]
    assert sorted(map(tuple, found.select(*seconds).collect())) == want
    assert not (Path(out_dir) / "checkpoints/lines/state").exists()


def test_a_replayed_batch_moves_no_center(spark, sf_small, out_dir, monkeypatch):
    """Every batch is handed over twice, as after a stop before its commit."""
    once = rows_of(SPt.kmeans_online_stream(spark, sf_small, out_dir).collect())
    handler = DataStreamWriter.foreachBatch

    def twice(self, absorb):
        return handler(self, lambda batch, batch_id: [absorb(batch, batch_id) for _ in range(2)] and None)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", twice)
    assert rows_of(SPt.kmeans_online_stream(spark, sf_small, out_dir + "-replayed").collect()) == once
