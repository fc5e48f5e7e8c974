"""Hard negatives for contrastive training, found by filtering on summaries of vector segments."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.shards import Search, ask_shards, deal_vectors, in_all_shards, whole_products, whole_rows
from cohortkit.sources.storage import materialize

#: Segments of a vector at each level of the filter, coarse first.
SEGMENTS = (1, 4, 16)


class Summaries:
    """Means and deviations of the segments of many vectors, at every level of :data:`SEGMENTS`.

    Over a segment of ``n`` components, an inner product is ``n`` times the product of the two means, plus or
    minus at most the product of the two deviations (the lengths of what is left without the mean).
    """

    def __init__(self, rows: np.ndarray):
        self.levels = []
        for parts in SEGMENTS:
            cuts = np.unique(np.linspace(0, rows.shape[1], parts + 1).astype(int))
            sizes = np.diff(cuts)
            if not len(sizes):
                continue
            means = np.add.reduceat(rows, cuts[:-1], axis=1) / sizes
            rest = rows - np.repeat(means, sizes, axis=1)
            self.levels.append((means * np.sqrt(sizes), np.sqrt(np.add.reduceat(rest * rest, cuts[:-1], axis=1))))

    def within(self, query: Summaries, some: np.ndarray, lowest: float, highest: float, most: int | None) -> np.ndarray:
        """Those of the rows ``some`` whose inner product with the only row of ``query`` may lie in the range.

        With ``most``, rows that can't be among the ``most`` highest are left out too.
        """
        for (means, deviations), (mean, deviation) in zip(self.levels, query.levels):
            middle, spread = means[some] @ mean[0], deviations[some] @ deviation[0]
            spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # rounding
            if most and len(some) > most:
                lowest = max(lowest, np.partition(middle - spread, -most)[-most])
            some = some[(middle + spread >= lowest) & (middle - spread <= highest)]
        return some


class Shard:
    """The vectors of one shard with their labels and summaries."""

    def __init__(self, table: pa.Table, scale: int):
        self.rows = whole_rows(table.column("vector"), scale)
        self.ids, self.labels = (np.asarray(table.column(name)) for name in ("id", "label"))
        self.summaries = Summaries(self.rows)

    def scores(self, query: np.ndarray, some: np.ndarray, lowest: float, highest: float, most: int | None = None):
        """Rows among ``some`` with an inner product in the range, best first, and their products."""
        some = self.summaries.within(Summaries(query[None, :]), some, lowest, highest, most)
        products = whole_products(query, self.rows[some])
        inside = (products >= lowest) & (products <= highest)
        some, products = some[inside], products[inside]
        first = np.lexsort((self.ids[some], -products))[:most]
        return some[first], products[first]


def _answers(shard: Shard, scale: int, ask: Callable[[dict, np.ndarray], list[tuple]], names: list[str]) -> Search:
    """A search that collects what ``ask`` returns for every query: rows of 64-bit numbers."""

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = whole_rows(batch.column("vector"), scale, shard.rows.shape[1])
        asked = batch.drop_columns(["vector"]).to_pylist()
        rows = [row for each, query in zip(asked, queries) for row in ask(each, query)]
        columns = np.array(rows, np.int64).reshape(-1, len(names)).T
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=names)

    return search


def hard_negatives(
    vectors: DataFrame,
    id_col: str,
    vector_col: str,
    label: Column,
    anchors: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    A score is the inner product with the anchor, of components taken as ``floor(scale * x)``; higher ones
    come first, ties by smaller id. Anchors are the rows for which ``anchors``, a condition on the column
    ``id``, is true. Their positives are their first ``n_positives`` other rows of the same label. For each
    positive this returns the first ``n_negatives`` rows of other labels that score at most as high and at
    least ``least_percent`` percent of it: ``anchor_id, positive_id, rank`` (from 1)``, negative_id,
    positive_score, negative_score``. Where there are fewer, all are returned; an anchor without
    positives, and a positive without negatives (one with a score below 0 has none), gives no row.

    Rows without an id or label take no part, nor do vectors that are null or hold a null or non-finite
    component. Rows that share an id count as one, a short vector as filled up with zeros; an empty table
    gives no rows. A label may hold any share of the rows, since shards are dealt by id.
    """
    rows, shards = deal_vectors(vectors.withColumn("label", label), id_col, vector_col, "label")
    asked = in_all_shards(rows.where(anchors), shards)

    def find_positives(table: pa.Table) -> Search:
        shard = Shard(table, scale)

        def ask(anchor: dict, query: np.ndarray) -> list[tuple]:
            same = np.flatnonzero((shard.labels == anchor["label"]) & (shard.ids != anchor["id"]))
            found, scores = shard.scores(query, same, -np.inf, np.inf, n_positives)
            return [(anchor["id"], *each) for each in zip(shard.ids[found], scores)]

        return _answers(shard, scale, ask, ["id", "positive_id", "score"])

    near = ask_shards(rows, asked, find_positives, "id long, positive_id long, score long")
    best = Window.partitionBy("id").orderBy(F.desc("score"), "positive_id")
    positives = materialize(near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_positives), "positives")
    wanted = positives.where("score >= 0").groupBy("id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))

    def find_negatives(table: pa.Table) -> Search:
        shard = Shard(table, scale)

        def ask(anchor: dict, query: np.ndarray) -> list[tuple]:
            ranges = [(p["positive_id"], p["score"], -(-least_percent * p["score"] // 100)) for p in anchor["positives"]]
            other = np.flatnonzero(shard.labels != anchor["label"])
            lowest, highest = min(low for _, _, low in ranges), max(high for _, high, _ in ranges)
            found, scores = shard.scores(query, other, lowest, highest)
            rows = []
            for positive, high, low in ranges:
                inside = np.flatnonzero((scores <= high) & (scores >= low))[:n_negatives]
                rows += [(anchor["id"], positive, high, *each) for each in zip(shard.ids[found[inside]], scores[inside])]
            return rows

        return _answers(shard, scale, ask, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = ask_shards(
        rows,
        asked.join(wanted, "id"),
        find_negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n_negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
