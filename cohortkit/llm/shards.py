"""Queries over vectors that are dealt into shards: each shard is built once and asked in turn."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.storage import materialize

#: Vectors of one shard, on average.
SHARD_ROWS = 16_384

#: Answers one batch of queries over the shard it was made for.
Search = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]


def deal_vectors(vectors: DataFrame, id_col: str, vector_col: str, *others: str) -> tuple[DataFrame, int]:
    """Sound vectors with a shard each (``shard, id, vector, ...``), and the number of shards.

    Vectors that are null or hold a null or non-finite component are left out, and so are rows without an
    id or one of ``others``. Of several rows with one id, the least counts.
    """
    value = F.col(vector_col).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    for name in (id_col, *others):
        sound &= F.col(name).isNotNull()
    row = F.struct(*others, value.alias("vector"))
    single = vectors.where(sound).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row"))
    stored = materialize(single.select("id", "row.*"), "vectors")
    shards = max(1, -(-stored.count() // SHARD_ROWS))
    return stored.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")), shards


def in_all_shards(queries: DataFrame, shards: int) -> DataFrame:
    """Every query once for each shard."""
    return queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))


def ask_shards(rows: DataFrame, queries: DataFrame, build: Callable[[pa.Table], Search], schema: str) -> DataFrame:
    """Answer the queries of every shard from its rows.

    Both tables have a column ``shard``; they may differ in the others. Rows reach a task shard by shard,
    before the queries. ``build`` gets all rows of one shard, and what it returns gets the queries in
    batches, so memory doesn't grow with their number.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, search = None, [], None
        for batch in batches:
            shard, asks = (np.asarray(batch.column(name).cast(pa.int64())) for name in ("shard", "asks"))
            cuts = np.flatnonzero(np.diff(2 * shard + asks)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(shard)]):
                if stop > start and shard[start] != current:
                    current, held, search = shard[start], [], None
                part = batch.slice(start, stop - start)
                if stop > start and not asks[start]:
                    held.append(part)
                elif held:
                    search = search or build(pa.Table.from_batches(held))
                    yield from search(part)

    both = rows.withColumn("asks", F.lit(False)).unionByName(
        queries.withColumn("asks", F.lit(True)), allowMissingColumns=True
    )
    return both.repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(answer, schema)


def whole_rows(column: pa.Array | pa.ChunkedArray, scale: int, width: int | None = None) -> np.ndarray:
    """``floor(scale * x)`` of every component, a vector a row, in doubles.

    Rows have ``width`` components, by default those of the longest vector: short vectors are filled up with
    0, and what exceeds the width is cut off.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.asarray(column.value_lengths())
    longest = sizes.max(initial=0)
    rows = np.zeros((len(sizes), max(longest, width or 0)))
    rows[:, :longest][np.arange(longest) < sizes[:, None]] = np.floor(scale * np.asarray(column.flatten(), np.float64))
    return rows[:, :width]


def whole_products(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; those beyond 64 bits become the nearest 64-bit number."""
    safe = (2.0**53 / max(len(query), 1)) ** 0.5
    products = rows @ query
    large = np.abs(rows).max(axis=1, initial=0) > safe
    if np.abs(query).max(initial=0) > safe:
        large[:] = True
    if not large.any():
        return products.astype(np.int64)
    found = np.where(large, 0, products).astype(np.int64)
    factors = [int(x) for x in query]
    for at in np.flatnonzero(large):
        exact = sum(int(x) * y for x, y in zip(rows[at], factors))
        found[at] = min(max(exact, -(2**63)), 2**63 - 1)
    return found
