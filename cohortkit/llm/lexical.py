"""Ranked lexical search: documents for every item of a query set, by dense blocked products."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.sources.storage import materialize

#: Most cells of the items' weights in one pass (items times distinct terms), and of a tile of documents.
#: Only the items of one pass are sent to the tasks.
PASS_CELLS, TILE_CELLS = 8_000_000, 4_000_000
#: Most terms and documents that are multiplied at once.
TILE_TERMS, TILE_DOCS = 4096, 512
#: Bytes of a text whose terms are counted at once.
SLICE = 4_000_000

#: Letters, digits and everything beyond ASCII make up terms; A-Z count as a-z, all other bytes part terms.
FOLD = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def count_terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a whole UTF-8 text."""
    folded, counts, at = text.translate(FOLD), Counter(), 0
    while at < len(folded):
        end = folded.find(b" ", at + SLICE)
        end = len(folded) if end < 0 else end
        counts.update(folded[at:end].split())
        at = end
    return counts


def _term_counts(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, term, uses`` for all terms of every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = count_terms(text.as_py() or b"")
                yield pa.RecordBatch.from_pydict(
                    {"id": pa.array([key] * len(found), pa.int64()), "term": pa.array(found.keys(), pa.binary()),
                     "uses": pa.array(found.values(), pa.int64())}
                )

    texts = table.select(F.col(id_col).cast("long"), F.col(text_col).cast("string").cast("binary"))
    return texts.mapInArrow(count, "id long, term binary, uses long")


def _passes(items: DataFrame, id_col: str, text_col: str) -> Iterator[dict[int, dict[bytes, int]]]:
    """The items with their terms, as many at a time as one pass takes."""
    known = items.where(F.col(id_col).isNotNull()).select(id_col, text_col).distinct()
    terms = _term_counts(known, id_col, text_col).groupBy("id", "term").agg(F.sum("uses").alias("uses"))
    held: dict[int, dict[bytes, int]] = {}
    distinct: set[bytes] = set()
    for row in terms.orderBy("id", "term").toLocalIterator():
        if row["id"] not in held and len(held) * len(distinct) >= PASS_CELLS:
            yield held
            held, distinct = {}, set()
        term = bytes(row["term"])
        held.setdefault(row["id"], {})[term] = row["uses"]
        distinct.add(term)
    if held:
        yield held


def _matches(docs: DataFrame, id_col: str, text_col: str, terms: list[bytes]) -> DataFrame:
    """Documents with terms: their number ``n``, and which of ``terms`` (``places``) occur how often (``uses``)."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(terms)}
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = count_terms(text.as_py() or b"")
                if counts:
                    common = sorted(place[term] for term in counts.keys() & place.keys())
                    rows.append((key, counts.total(), common, [counts[terms[i]] for i in common]))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names, numbers = ["doc_id", "n", "places", "uses"], pa.list_(pa.int64())
    types = [pa.int64(), pa.int64(), numbers, numbers]
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string").cast("binary"))
    return texts.mapInArrow(match, "doc_id long, n long, places array<long>, uses array<long>")


class TileRanking:
    """Keeps the ``k`` best documents of every item while tiles of documents pass.

    ``weights`` has a row for each item and a column for each term. A tile is multiplied by them in doubles,
    a stretch of terms at a time; stretches are so short that no partial sum reaches 2^53, so sums are exact.
    """

    def __init__(self, weights: np.ndarray, k: int, highest_impact: int):
        self.weights, self.k = weights, k
        self.least = np.ones(len(weights), np.int64)  # a score of 0 doesn't count
        self.scores = [np.empty(0, np.int64)] * len(weights)
        self.ids = [np.empty(0, np.int64)] * len(weights)
        self.cuts, total = [0], np.zeros(len(weights))
        for term, column in enumerate(weights.T):
            total = total + column * highest_impact
            if term - self.cuts[-1] >= TILE_TERMS or total.max() >= 2**53:
                self.cuts.append(term)
                total = column * highest_impact
        self.cuts.append(weights.shape[1])

    def add(self, ids: np.ndarray, impacts: np.ndarray) -> None:
        """Rank a tile of documents; ``impacts`` has a row for each term and a column for each document."""
        scores = np.zeros((len(self.weights), len(ids)), np.int64)
        for start, stop in zip(self.cuts, self.cuts[1:]):
            scores += (self.weights[:, start:stop] @ impacts[start:stop]).astype(np.int64)
        near = scores >= self.least[:, None]  # equal scores may still win by their id
        for item in np.flatnonzero(near.any(axis=1)):
            all_scores = np.append(self.scores[item], scores[item, near[item]])
            all_ids = np.append(self.ids[item], ids[near[item]])
            first = np.lexsort((all_ids, -all_scores))[: self.k]
            self.scores[item], self.ids[item] = all_scores[first], all_ids[first]
            if len(first) == self.k:
                self.least[item] = self.scores[item][-1]


def _best(matches: DataFrame, items: dict[int, dict[bytes, int]], terms: list[bytes], k: int) -> DataFrame:
    """The ``k`` best documents of each item in every partition: ``item_id, doc_id, score``."""
    n_docs, length = matches.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(matches.select(F.explode("places").alias("place")).groupBy("place").count().collect())
    worth = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(terms))]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(terms)}
        weights = np.zeros((len(items), len(terms)))
        for row, found in enumerate(items.values()):
            for term, uses in found.items():
                weights[row, place[term]] = worth[place[term]] * uses
        ranking = TileRanking(weights, k, highest_impact=1_000_000)
        width = min(TILE_DOCS, max(1, TILE_CELLS // len(terms)))
        impacts = np.zeros((len(terms), width))
        for batch in batches:
            for at in range(0, batch.num_rows, width):
                tile = batch.slice(at, width)
                places, uses = (np.asarray(tile.column(name).flatten()) for name in ("places", "uses"))
                # Python's integers, as the product may exceed 64 bits in a large corpus.
                norms = [75 + 25 * n * n_docs // length for n in tile.column("n").to_pylist()]
                sizes = np.asarray(tile.column("places").value_lengths())
                columns = np.repeat(np.arange(tile.num_rows), sizes)
                impacts[places, columns] = 1_000_000_000 * uses // (1000 * uses + 12 * np.repeat(norms, sizes))
                ranking.add(np.asarray(tile.column("doc_id")), impacts[:, : tile.num_rows])
                impacts[places, columns] = 0
        counts = [len(ids) for ids in ranking.ids]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array(list(items), np.int64), counts)),
                pa.array(np.concatenate(ranking.ids)),
                pa.array(np.concatenate(ranking.scores)),
            ],
            names=["item_id", "doc_id", "score"],
        )

    named = matches.where("doc_id is not null and size(places) > 0")
    return named.mapInArrow(rank, "item_id long, doc_id long, score long")


def rank_documents(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_col: str = "text",
    k: int = 20,
) -> DataFrame:
    """The ``k`` documents that match each item's terms best: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased. Rare terms weigh
    more, repeats in a document count less and less, and long documents count less; all scores are whole
    numbers. Equal scores are ranked by smaller id, and documents with a score of 0 are left out.

    Null and empty texts have no terms: such items give no row, such documents count nowhere. Documents
    without an id count in the statistics but are not returned; items without an id are ignored. Repeated
    documents are ranked each by itself, repeated items once, and different texts of one item count as one
    text. Empty tables give no rows; other columns are ignored.

    Items are searched in passes of a bounded size. Texts are read once in a pass; what they have
    in common with the items is stored before the statistics and the ranking use it.
    """
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _passes(items, item_id, text_col):
        terms = sorted(set().union(*block.values()))
        matches = materialize(_matches(docs, doc_id, text_col, terms), "term-matches")
        found = found.union(_best(matches, block, terms, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("item_id", "rank", "doc_id", "score")
    )
