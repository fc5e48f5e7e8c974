"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.shingles import mix, shingle_set
from cohortkit.operators.components import connected_components
from cohortkit.sources.storage import materialize

UNIVERSE = 1 << 20
BANDS, ROWS = 32, 5
#: Text bytes of one verification block; a task holds two blocks at most.
BLOCK_BYTES = 4_000_000
#: A table of (id, group) rows up to this count (about 32 MB) is broadcast, a longer one shuffled.
BROADCAST_ROWS = 1_000_000


class CirculantMinHash:
    """Signatures from two permutations of one universe of positions.

    The first permutation scatters the shingles over the universe. The second one is stored
    once as a ring; coordinate k reads it shifted by k places, so the values of all coordinates
    for one shingle are neighbours in memory. Each coordinate keeps its minimum over the set.
    """

    def __init__(self, coordinates: int, seed: int = 7):
        ring = np.random.default_rng(seed).permutation(UNIVERSE).astype(np.uint32)
        ring = np.concatenate([ring, ring[: coordinates - 1]])
        self.shifted = np.lib.stride_tricks.sliding_window_view(ring, coordinates)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        places = (shingles * np.uint64(0x2545F4914F6CDD1D) + np.uint64(97)) % np.uint64(UNIVERSE)
        places = places.astype(np.int64)
        low = self.shifted[places[0]]
        for at in range(0, len(places), 256):
            low = np.minimum(low, self.shifted[places[at : at + 256]].min(axis=0))
        return low


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` neighbouring coordinates, different in each band."""
    parts = signature.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(1, len(parts) + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, k])
    return keys.view(np.int64)


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per document: shingle count, a digest of the whole set, and its band keys.

    A text without words has count 0 and neither digest nor bands.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(BANDS * ROWS)
        for batch in batches:
            counts, digests, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set((text.as_py() or "").encode(), width)
                counts.append(len(shingles))
                some = len(shingles) > 0
                digests.append(hashlib.blake2b(shingles, digest_size=16).digest() if some else None)
                bands.append(band_keys(minhash(shingles), ROWS) if some else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def linked_pairs(
    sets: list[np.ndarray], sides: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links that join the same sets together as all pairs of enough similarity would.

    Compares every pair whose sides may meet (both 0, or one 0 and one 1) exactly, except pairs
    that earlier links already connect.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(codes.max() + 1, np.int32)
    label = np.arange(len(sets))
    across = sides.any()
    found = []
    for i in range(len(sets) - 1):
        later = slice(i + 1, None)
        able = label[later] != label[i]
        able &= 100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i])
        if across:
            able &= sides[later] != sides[i]
        if not able.any():
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[codes[starts[i + 1] :]], starts[later] - starts[i + 1])
        mark[own] = 0
        near = able & (100 * common >= percent * (sizes[later] + sizes[i] - common))
        for j in np.flatnonzero(near) + i + 1:
            if label[j] != label[i]:
                found.append((i, int(j)))
                label[label == label[j]] = label[i]
    return found


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set of
    ``width``-word shingles), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (true for that smallest id). Shorter texts are one shingle. Null and
    wordless texts link with nothing. A row without an id has neither component nor link and is
    kept; rows that share an id count as one node. Other columns are ignored.

    Steps: documents with the same set count once; the others share buckets of equal bands (a
    pair at 0.8 misses all 32 bands with a chance of 3 in a million); documents connected by
    buckets form candidate groups; and inside each group the full sets are compared. A
    group larger than a block is dealt out as pairs of blocks, so no task holds a whole group.
    """
    seen = materialize(sketches(docs, id_col, text_col, width), "sketches")
    whole = seen.where("doc_id is not null and digest is not null")
    firsts = whole.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = whole.join(firsts, "digest").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    once = whole.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    banded = once.select("doc_id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
    met = banded.join(heads.where("head < last").drop("last"), "band").where("doc_id <> head")
    groups = connected_components(met.select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    members = materialize(
        groups.union(groups.select("component", "component").distinct()).toDF("doc_id", "group"),
        "groups",
    )
    verified = _verified(docs, id_col, text_col, members, width, percent)
    found = connected_components(copies.union(verified))
    return seen.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without near-duplicates: of every group the document with the smallest id stays.

    Takes the options of :func:`near_duplicates`. Rows are passed on unchanged.
    """
    found = materialize(near_duplicates(docs, id_col, **options).where("not kept").select("doc_id"), "copies")
    gone = found.select(F.col("doc_id").alias("_gone"))
    gone = F.broadcast(gone) if gone.count() <= BROADCAST_ROWS else gone
    return docs.join(gone, F.col(id_col) == F.col("_gone"), "left_anti")


def _verified(
    docs: DataFrame, id_col: str, text_col: str, members: DataFrame, width: int, percent: int
) -> DataFrame:
    """Exact links inside every candidate group, as columns ``a`` and ``b``."""
    small = members.count() <= BROADCAST_ROWS
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = materialize(texts.join(F.broadcast(members) if small else members, "doc_id"), "members")
    sizes = texts.groupBy("group").agg(
        F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).cast("int").alias("blocks")
    )
    dealt = (
        texts.join(sizes, "group")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0)))))
        .select(
            "group",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "doc_id",
            "text",
        )
    )

    def verify(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        sets = [shingle_set((t or "").encode(), width) for t in table.column("text").to_pylist()]
        block = np.array(table.column("block"))
        filled = [k for k, s in enumerate(sets) if len(s)]
        pairs = []
        if len(filled) > 1:
            sides = (block != table.column("low")[0].as_py())[filled]
            pairs = linked_pairs([sets[k] for k in filled], sides, percent)
        return pa.table(
            {
                "a": pa.array([ids[filled[i]] for i, _ in pairs], pa.int64()),
                "b": pa.array([ids[filled[j]] for _, j in pairs], pa.int64()),
            }
        )

    return dealt.groupBy("group", "low", "high").applyInArrow(verify, "a long, b long")
