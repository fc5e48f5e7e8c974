"""Connected components of small link tables, with numbers and structs as ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.operators.components import connected_components


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 8), (8, 7), (6, 6), (None, 1)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(4, 3), (5, 3), (9, 3), (8, 7)}
    assert connected_components(edges.limit(0)).count() == 0


def test_ids_of_two_fields(spark):
    edges = spark.createDataFrame([("x", 1, 2), ("y", 2, 3), ("x", 2, 5), ("y", 9, 3)], "file string, a long, b long")
    named = edges.select(*[F.struct("file", F.col(end).alias("line")).alias(end) for end in ("a", "b")])
    found = connected_components(named).select("node.file", "node.line", "component.line").collect()
    assert {tuple(r) for r in found} == {("x", 2, 1), ("x", 5, 1), ("y", 3, 2), ("y", 9, 2)}
