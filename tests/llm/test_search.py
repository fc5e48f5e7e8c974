"""Exact searches against brute force, on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import lexical, nearest, negatives, shards

VECTORS = "vec_id long, embedding array<float>, label int, score string, shard string"


def made_vectors() -> list[tuple]:
    """Clusters, equal vectors, missing and infinite components, short, empty and huge vectors."""
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(4, 12))
    rows = [(i, (centers[i % 4] + 0.4 * rng.normal(size=12)).tolist(), i % 4 % 3) for i in range(600)]
    rows += [(1000 + i, rows[10][1], i % 2) for i in range(30)]
    rows += [(700, None, 1), (710, [None] * 12, 1), (720, [math.nan] * 12, 1), (730, [math.inf] * 12, 1)]
    rows += [(740, [1.0, 2.0], 2), (750, [], 2), (760, [0.0] * 12, 2), (770, [3e9] * 12, 1), (780, [0.5] * 12, None)]
    rows += [(None, [1.0] * 12, 1), rows[20], rows[20]]
    return [(*row, "x", "y") for row in rows]


def whole(rows: list[tuple], scale: int) -> dict[int, list[int]]:
    sound = {i: v for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    return {i: [math.floor(scale * float(np.float32(x))) for x in v] for i, v in sound.items()}


def dot(a: list[int], b: list[int]) -> int:
    return min(max(sum(x * y for x, y in zip(a, b)), -(2**63)), 2**63 - 1)


@pytest.mark.parametrize("shard_rows", [shards.SHARD_ROWS, 100])
def test_top_products_match_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(shards, "SHARD_ROWS", shard_rows)
    rows = made_vectors()
    table = spark.createDataFrame(rows, VECTORS)
    found = nearest.top_products(table, "vec_id", "embedding", F.expr("id % 10 = 0"))
    known = whole(rows, 1024)
    expected = []
    for query in (i for i in known if i % 10 == 0):
        best = sorted((-dot(known[query], v), i) for i, v in known.items() if i != query)[:10]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_tree_boxes_hold_their_points():
    points = np.random.default_rng(1).integers(-50, 50, (1000, 3)).astype(float)
    tree = nearest.BoxTree(points, leaf=10)
    leaves = [span for span, child in zip(tree.spans, tree.children) if not child]
    assert sorted(np.concatenate([tree.order[span] for span in leaves])) == list(range(1000))
    assert max(span.stop - span.start for span in leaves) <= 10
    bounds = tree.bounds(points[:5])
    for node, span in enumerate(tree.spans):
        assert (bounds[:, node] >= (points[:5] @ points[tree.order[span]].T).max(axis=1)).all()


@pytest.mark.parametrize("shard_rows", [shards.SHARD_ROWS, 100])
def test_hard_negatives_match_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(shards, "SHARD_ROWS", shard_rows)
    rows = [row for row in made_vectors() if row[0] != 770]
    found = negatives.hard_negatives(
        spark.createDataFrame(rows, VECTORS), "vec_id", "embedding", F.col("label"), F.expr("id % 10 = 0")
    )
    labels = {row[0]: row[2] for row in rows if row[2] is not None}
    known = {i: v for i, v in whole(rows, 256).items() if i in labels}
    expected = []
    for anchor in (i for i in known if i % 10 == 0):
        scores = sorted((-dot(known[anchor], v), i) for i, v in known.items() if i != anchor)
        positives = [(i, -s) for s, i in scores if labels[i] == labels[anchor]][:5]
        others = [(i, -s) for s, i in scores if labels[i] != labels[anchor]]
        for positive, high in positives:
            near = [(i, s) for i, s in others if 80 * high <= 100 * s <= 100 * high][:5]
            expected += [(anchor, positive, rank, i, high, s) for rank, (i, s) in enumerate(near, 1)]
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_summaries_bound_products():
    rows = np.random.default_rng(2).normal(size=(500, 20)) + 0.5
    products = rows[1:] @ rows[0]
    query, others = negatives.Summaries(rows[:1]), negatives.Summaries(rows[1:])
    for low, high in ((5, 9), (-np.inf, 0), (20, np.inf)):
        left = others.within(query, np.arange(499), low, high, None)
        assert set(np.flatnonzero((products >= low) & (products <= high))) <= set(left)
    best = others.within(query, np.arange(499), -np.inf, np.inf, 7)
    assert set(np.argsort(-products)[:7]) <= set(best)


def ranked(docs: list[tuple], items: dict[int, str], k: int) -> list[tuple]:
    """The ranking by its definition, one document and item at a time."""

    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    rows = []
    for item, text in items.items():
        scores = []
        for i, c in counts:
            m = 100 - 25 + (25 * c.total() * n) // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_ranking_matches_its_definition(spark, monkeypatch):
    rng = np.random.default_rng(4)
    words = ["Ärger", "ÄRGER", "naïve", "x1", "the", "The", "\U0001f600", *(f"w{i}" for i in range(40))]
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(300)]
    docs = [*enumerate(texts), (900, texts[3]), (901, texts[3]), (902, None), (903, " .,\n"), (904, "the " * 9000), (None, "w1 w2")]
    items = {1: "The naïve w1, w1 & w2_w3", 2: texts[3], 3: None, 4: "unknown", 5: "", 6: "Ärger ärger x1"}
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame([*items.items(), (2, texts[3]), (None, "w1")], "item_id long, text string")
    expected = sorted(ranked(docs, items, 20))
    for sizes in ({}, {"PASS_CELLS": 10, "TILE_DOCS": 7, "TILE_TERMS": 3, "SLICE": 50}):  # one tile, then many
        for name, value in sizes.items():
            monkeypatch.setattr(lexical, name, value)
        assert sorted(map(tuple, lexical.rank_documents(spark, table, asked).collect())) == expected


def test_sums_stay_exact_in_tiles():
    weights = np.full((1, 40), 2.0**31 + 1)
    ranking = lexical.TileRanking(weights, 5, highest_impact=1_000_000)
    ranking.add(np.array([7]), np.full((40, 1), 999_999.0))
    assert len(ranking.cuts) > 2 and ranking.scores[0].tolist() == [40 * (2**31 + 1) * 999_999]


def test_searches_of_empty_tables(spark):
    nothing = spark.createDataFrame([], VECTORS)
    asks = F.expr("id % 10 = 0")
    assert nearest.top_products(nothing, "vec_id", "embedding", asks).count() == 0
    assert negatives.hard_negatives(nothing, "vec_id", "embedding", F.col("label"), asks).count() == 0
    texts = spark.createDataFrame([(1, "a b")], "id long, text string")
    for docs, items in ((texts.limit(0), texts), (texts, texts.limit(0))):
        assert lexical.rank_documents(spark, docs, items, "id", "id").count() == 0
