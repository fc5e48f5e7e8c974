"""Delimited text sources and sinks: tokenising rules and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import clustering as C
from cohortkit.sources.text import scan_counted_lines, scan_delimited, scan_line_table, write_centers, write_delimited, write_template


def test_scan_delimited_rules(spark, tmp_path):
    path = tmp_path / "scores.txt"
    # Made-up score lines with deliberate defects.
    path.write_text("1 80 \n007 80\n1  80\n 1 80\n1\t80\nx 80\n\n")
    schema = [("id", "bigint"), ("score", "double")]
    kept = scan_delimited(spark, str(path), schema, on_error="drop").collect()
    assert sorted(map(tuple, kept)) == [(1, 80.0), (7, 80.0)]
    with pytest.raises(Exception):
        scan_delimited(spark, str(path), schema, on_error="fail").collect()


def test_layouts_and_null_rejection(spark, tmp_path):
    df = spark.createDataFrame([(1, 80.0, "Ann")], "id bigint, score double, name string")
    write_delimited(df, str(tmp_path / "space"), ["id", "score"])
    write_template(df, str(tmp_path / "tuple"), "(%s,%s)", ["id", "score"])
    assert spark.read.text(str(tmp_path / "space")).first().value == "1 80.0"
    assert spark.read.text(str(tmp_path / "tuple")).first().value == "(1,80.0)"
    with pytest.raises(Exception):
        write_delimited(df, str(tmp_path / "space"), ["id", "score"])
    nulls = spark.createDataFrame([(1, None)], "id bigint, score double")
    with pytest.raises(Exception):
        write_delimited(nulls, str(tmp_path / "nulls"), ["id", "score"])


def test_line_numbers_survive_many_splits(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    for f in range(3):
        (folder / f"p{f}.txt").write_text("".join(f"{f},{i}\n" for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        table = scan_line_table(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(table) == 15000
    for r in table:
        f, i = r.line.split(",")
        assert r.file.endswith(f"p{f}.txt") and r.line_no == int(i)


def test_lines_are_counted_without_reading_them_again(spark, tmp_path, capsys):
    for name, text in (("a=1", "x\n\ny\n"), ("a=2", "z\n"), ("a=__HIVE_DEFAULT_PARTITION__", "w\n"), ("a=3", "")):
        (tmp_path / "files" / name).mkdir(parents=True)
        (tmp_path / "files" / name / "part.txt").write_text(text)
    lines, counts = scan_counted_lines(spark, str(tmp_path / "files"), "a")
    assert sorted(map(tuple, counts.collect()), key=str) == [("1", 3), ("2", 1), (None, 1)]
    assert lines.count() == 5
    counts.explain()
    plan = capsys.readouterr().out
    assert "line-offsets" in plan and "line-table" not in plan and "Join" not in plan


def test_numbering_lines_shuffles_none_of_them(spark, tmp_path, capsys):
    (tmp_path / "long.txt").write_text("".join(f"{i}\n" for i in range(100)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to send around
    try:
        scan_line_table(spark, str(tmp_path / "long.txt")).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_centers_round_trip(spark, tmp_path):
    centers = spark.createDataFrame(
        [("a", 1, [0.5, -2.0]), ("a", 0, [2 / 3, 1e7]), ("b", 0, [1.0, 2.0, 3.0])],
        "dataset string, cluster_id int, center array<double>",
    )
    write_centers(centers, str(tmp_path / "c"))
    back = {(r.dataset, r.cluster_id): r.center for r in C.scan_centers(spark, str(tmp_path / "c")).collect()}
    assert back == {("a", 0): [2 / 3, 1e7], ("a", 1): [0.5, -2.0], ("b", 0): [1.0, 2.0, 3.0]}


def test_scan_points_from_text(spark, tmp_path):
    (tmp_path / "pts").mkdir()
    (tmp_path / "pts" / "d.txt").write_text("2,3\n0,0\n2,3\n\n5,5\n")
    heads, points = C.scan_points(spark, str(tmp_path / "pts"))
    assert [(r.k, r.total) for r in heads.collect()] == [(2, 3)]
    assert sorted((r.line_no, tuple(r.features)) for r in points.collect()) == [
        (1, (0.0, 0.0)), (2, (2.0, 3.0)), (4, (5.0, 5.0))]
