"""Token files: raw ids in document order, with a minimal perfect hash index for keyed access."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkit.llm.shingles import mix
from cohortkit.llm.tokens import SLICE_CHARS, PieceIds

#: Ids of one block; a longer document gets a block of its own.
BLOCK_IDS = 2_000_000
#: Bytes of the words and ids that a Python worker remembers from task to task.
WORD_BYTES = 200_000_000
#: Stands for a null key.
NO_KEY = -(1 << 63)
FIELDS = (
    "part int, block int, first_key long, last_key long, start long, n_tokens long, keys binary, "
    "lengths binary, levels binary, bits binary, slots binary, prints binary, payload binary"
)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys.

    Every level is a bit table in which the keys left over are hashed; a key alone at its place
    sets the bit and is done, the others go on to the next level. The number of set bits before a
    key's place is its slot, so n keys fill slots 0 to n-1. ``prints`` holds a fingerprint per
    slot, by which keys that were never stored are told apart.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self.before = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.full(1, level + 1, np.uint64))) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def fingerprints(keys: np.ndarray) -> np.ndarray:
        return mix(keys * np.uint64(0xA0761D6478BD642F) + np.uint64(1)).astype(np.uint32)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        left, levels, tables = keys.view(np.uint64), [], []
        while len(left):
            size = 2 * len(left)
            places = cls._places(left, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(size)
            tables.append(alone)
            left = left[~alone[places]]
        return cls(np.array(levels, np.int64), np.concatenate([*tables, np.zeros(0, bool)]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; a key that isn't stored gets any slot, or -1."""
        found, start, keys = np.full(len(keys), -1), 0, keys.view(np.uint64)
        for level, size in enumerate(self.levels):
            left = np.flatnonzero(found < 0)
            places = start + self._places(keys[left], level, size)
            hit = self.bits[places]
            found[left[hit]] = self.before[places[hit]]
            start += size
        return found


def _block(part: int, number: int, start: int, keys: list[int], ids: list[bytes], kind: str) -> dict:
    keys_, lengths = np.array(keys, np.int64), np.array([len(x) // 4 for x in ids], np.int64)
    distinct, first = np.unique(keys_, return_index=True)
    table = PerfectHash.of(distinct)
    order = table.slots(distinct)
    slots, prints = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.uint32)
    slots[order], prints[order] = first, PerfectHash.fingerprints(distinct.view(np.uint64))
    payload = np.frombuffer(b"".join(ids), "<u4").astype(kind)
    arrays = {"keys": keys_, "lengths": lengths, "levels": table.levels, "bits": np.packbits(table.bits)}
    arrays |= {"slots": slots, "prints": prints, "payload": payload}
    numbers = {"part": part, "block": number, "first_key": keys[0], "last_key": keys[-1], "start": start}
    return numbers | {"n_tokens": int(lengths.sum())} | {name: x.tobytes() for name, x in arrays.items()}


def encode_words(rules: Tokenizer, words: list[str]) -> Iterator[bytes]:
    """Ids of every word as little-endian unsigned 32-bit integers.

    Words are encoded as texts of 2,000, since a call costs more than a word. The offsets of the tokens
    tell to which word each belongs.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
    for at in range(0, len(words), 2000):
        some = words[at : at + 2000]
        found = rules.encode(" ".join(some), add_special_tokens=False)
        starts = np.cumsum([0] + [len(word) + 1 for word in some])
        tokens = np.array([start for start, _ in found.offsets], np.int64)
        cuts = np.searchsorted(tokens, starts).tolist()
        ids = np.array(found.ids, "<u4").tobytes()
        yield from (ids[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:]))


def encode_texts(
    texts: pa.Array, words: PieceIds, simplify: Callable[[pa.Array], pa.Array] | None = None
) -> Iterator[bytes]:
    """Ids of every text as little-endian unsigned 32-bit integers, put together from those of its words.

    Arrow cuts the texts and numbers their distinct words, so Python sees each word of a slice of texts once.
    """
    texts = texts.fill_null("")
    if simplify:
        texts = simplify(texts)
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    at = 0
    while at < len(texts):
        held = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, held + SLICE_CHARS, "right")))
        cut = pc.split_pattern(pc.replace_substring(texts.slice(at, stop - at), "\n", " "), " ")
        found = cut.flatten().dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(words.of(set(distinct)).__getitem__, distinct))
        sizes = np.array(list(map(len, ids))) // 4
        places, codes = np.cumsum(sizes) - sizes, found.indices.to_numpy()
        after = np.cumsum(sizes[codes])
        moved = np.repeat(places[codes] - after + sizes[codes], sizes[codes])
        made = np.frombuffer(b"".join(ids), "<u4")[moved + np.arange(len(moved))]
        edges = np.append(0, after)[cut.offsets.to_numpy()].tolist()
        yield from (made[a:b].tobytes() for a, b in zip(edges, edges[1:]))
        at = stop


def ignore_case_and_marks(texts: pa.Array) -> pa.Array:
    """Texts with fewer distinct words and the same ids, for a tokenizer that ignores case and cuts before marks.

    A-Z become small, and a space parts them from a mark that follows. Texts with combining characters, which join
    some letters only when these are small, or with what may be a special token keep their case.
    """
    small = pc.if_else(pc.match_substring_regex(texts, r"\p{M}|<\|"), texts, pc.ascii_lower(texts))
    return pc.replace_substring_regex(small, r"([A-Za-z])([.,;:!?)])", r"\1 \2")


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    simplify: Callable[[pa.Array], pa.Array] | None = None,
) -> None:
    """Encode every text and write the ids to a new folder ``path`` in ascending order of ``id_col``.

    ``tokenizer`` is the JSON definition of a tokenizer that doesn't look across spaces and line
    feeds. No special tokens are added but ``end_id`` after every document. A null text has only
    the end id, a null id comes first, and rows with equal ids follow each other. Other columns
    aren't written. Each distinct word is encoded once while it is remembered, so ``simplify`` can save time: it
    turns texts into others that have the same ids but fewer distinct words.

    A file row is a block: the ids of some documents in a row, two bytes each where the vocabulary
    allows it and four otherwise, their keys and lengths, and the index from key to place.
    """
    kind = "<u2" if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    # A Python worker has one copy of a broadcast value for all its tasks, so they share the words met before.
    shared = docs.sparkSession.sparkContext.broadcast({})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        if "words" not in kept:
            kept["words"] = PieceIds(partial(encode_words, Tokenizer.from_str(tokenizer)), WORD_BYTES)
        end, part = end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        number = start = held = 0
        keys: list[int] = []
        ids: list[bytes] = []
        for batch in batches:
            for key, found in zip(batch.column(0).to_pylist(), encode_texts(batch.column(1), kept["words"], simplify)):
                keys.append(NO_KEY if key is None else key)
                ids.append(found + end)
                held += len(ids[-1]) // 4
                if held >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([_block(part, number, start, keys, ids, kind)], stored)
                    number, start, held, keys, ids = number + 1, start + held, 0, [], []
        if keys:
            yield pa.RecordBatch.from_pylist([_block(part, number, start, keys, ids, kind)], stored)

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    stored = pa.schema([(name, kinds[kind_]) for name, kind_ in map(str.split, FIELDS.split(", "))])
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(blocks, FIELDS).write.parquet(path)
    shared.destroy()


def _documents(block: dict, wanted: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Key, start and ids of the wanted documents of one block, found through its index."""
    levels = np.frombuffer(block["levels"], np.int64)
    bits = np.unpackbits(np.frombuffer(block["bits"], np.uint8), count=int(levels.sum())).astype(bool)
    keys, lengths = np.frombuffer(block["keys"], np.int64), np.frombuffer(block["lengths"], np.int64)
    starts = np.cumsum(lengths) - lengths
    width = len(block["payload"]) // max(1, int(lengths.sum()))
    payload = np.frombuffer(block["payload"], f"<u{width}")
    slots = PerfectHash(levels, bits).slots(wanted)
    known = np.frombuffer(block["prints"], np.uint32)[slots] == PerfectHash.fingerprints(wanted.view(np.uint64))
    first = np.frombuffer(block["slots"], np.int64)[slots]
    for key, at in zip(wanted[known & (slots >= 0)].tolist(), first[known & (slots >= 0)].tolist()):
        while at < len(keys) and keys[at] == key:
            yield key, int(starts[at]), payload[starts[at] : starts[at] + lengths[at]].astype("<u4").tobytes()
            at += 1


def read_token_files(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before, and ``ids`` holds little-endian unsigned 32-bit
    integers. With ``keys``, the key ranges of all blocks are looked up at once. Ids are then read only from
    the files that can hold the keys, and their blocks are asked for them through the index. Without
    ``keys``, every document is read.
    """
    table = spark.read.schema(FIELDS).parquet(path)
    ends = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = ends.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    if keys is not None:
        wanted = F.lit(sorted(set(keys))).cast("array<long>")
        table = table.where(F.exists(wanted, lambda key: key.between(F.col("first_key"), F.col("last_key"))))
        parts = [row.part for row in table.select("part").distinct().collect()]
        # Parquet skips files by plain comparisons only. The parser keeps a long chain of them shallow.
        table = table.where(" or ".join(f"part = {part}" for part in parts) or "false")
    blocks = table.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1).to_pylist()[0]
                wanted = np.unique(np.frombuffer(block["keys"], np.int64) if keys is None else np.array(keys, np.int64))
                found = list(_documents(block, wanted))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([None if key == NO_KEY else key for key, _, _ in found], pa.int64()),
                        pa.array([block["start"] + start for _, start, _ in found], pa.int64()),
                        pa.array([ids for _, _, ids in found], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return blocks.drop("before").mapInArrow(documents, "doc_id long, start long, ids binary")
