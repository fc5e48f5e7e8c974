"""Exact search for the highest inner products, with a KD-tree in every shard."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.shards import Search, ask_shards, deal_vectors, in_all_shards, whole_products, whole_rows
from cohortkit.sources.storage import materialize

#: Vectors of one leaf.
LEAF = 256

FOUND = "query_id long, vec_id long, score long"


class BoxTree:
    """A KD-tree: every node halves its points at the median of their widest dimension.

    Node ``n`` holds ``order[spans[n]]`` inside the box from ``low[n]`` to ``high[n]``, which touches its
    outermost points; its children are ``children[n]`` and the node after that, or there are none (0).
    """

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(points))
        self.spans, self.children = [slice(0, len(points))], []
        low, high = [], []
        for span in self.spans:  # grows while nodes are split
            inside = self.order[span]
            low.append(points[inside].min(axis=0))
            high.append(points[inside].max(axis=0))
            if len(inside) <= leaf:
                self.children.append(0)
                continue
            half = len(inside) // 2
            widest = points[inside, np.argmax(high[-1] - low[-1])]
            self.order[span] = inside[np.argpartition(widest, half)]
            self.children.append(len(self.spans))
            self.spans += [slice(span.start, span.start + half), slice(span.start + half, span.stop)]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """What the inner product of every query (row) with a point of each node (column) can't exceed."""
        most = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        return most + 1e-9 * np.abs(most)  # whole numbers are exact here unless they are huge


def _search(k: int, scale: int, table: pa.Table) -> Search:
    """The ``k`` best vectors of one shard for every query, found best box first."""
    points = whole_rows(table.column("vector"), scale)
    tree = BoxTree(points)
    points, ids = points[tree.order], np.asarray(table.column("id"))[tree.order]

    def best(query: np.ndarray, own: int, bounds: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        scores, found = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= least:
            _, node = heappop(waiting)
            child = tree.children[node]
            if child:
                heappush(waiting, (-bounds[child], child))
                heappush(waiting, (-bounds[child + 1], child + 1))
                continue
            span = tree.spans[node]
            products = whole_products(query, points[span])
            near = (products >= least) & (ids[span] != own)
            if near.any():
                scores, found = np.append(scores, products[near]), np.append(found, ids[span][near])
                first = np.lexsort((found, -scores))[:k]
                scores, found = scores[first], found[first]
                if len(scores) == k:
                    least = max(least, scores[-1])
        return scores, found

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = whole_rows(batch.column("vector"), scale, points.shape[1])
        own = batch.column("id").to_pylist()
        least = [float("-inf") if x is None else x for x in batch.column("least").to_pylist()]
        found = [best(*each) for each in zip(queries, own, tree.bounds(queries), least)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array(own, np.int64), [len(scores) for scores, _ in found])),
                pa.array(np.concatenate([ids for _, ids in found])),
                pa.array(np.concatenate([scores for scores, _ in found])),
            ],
            names=["query_id", "vec_id", "score"],
        )

    return search


def top_products(
    vectors: DataFrame, id_col: str, vector_col: str, asks: Column, k: int = 10, scale: int = 1024
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Components count as ``floor(scale * x)``, so scores are whole numbers and exact. Queries are the rows
    for which ``asks``, a condition on the column ``id``, is true; all other rows are candidates, the queries
    among them too. Ties go to the smaller id, and ``rank`` starts from 1. With fewer than ``k`` candidates
    all are returned. Vectors that are null or hold a null or non-finite component take no part, nor do rows
    without an id; rows that share an id count as one. A short vector counts as filled up with zeros. An
    empty table gives no rows, and other columns are ignored.

    Every query first searches the shard it lies in. The score of its k-th best there then goes with it to
    the other shards, where boxes that can't reach it are skipped.
    """
    rows, shards = deal_vectors(vectors, id_col, vector_col)
    queries = rows.where(asks)

    def build(table: pa.Table) -> Search:
        return _search(k, scale, table)

    home = materialize(ask_shards(rows, queries.withColumn("least", F.lit(None).cast("long")), build, FOUND), "home")
    least = home.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least")
    )
    away = in_all_shards(queries.withColumnRenamed("shard", "home"), shards).where("shard <> home").drop("home")
    found = home.union(ask_shards(rows, away.join(least, "id", "left"), build, FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
