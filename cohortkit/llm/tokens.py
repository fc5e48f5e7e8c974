"""Byte-level BPE by corpus-level merge replay, and a word cache for other tokenizers."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are merged in pieces: contractions, letters, numbers, other marks, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once, and bytes of the pieces and ids that a task remembers.
SLICE_CHARS, REMEMBERED_BYTES = 2_000_000, 100_000_000
#: What a remembered piece takes besides its characters and ids.
PIECE_BYTES = 150
#: Characters of new pieces that are encoded together; their merge index takes about 150 bytes each.
TOGETHER_CHARS = 200_000
#: Documents that leave a task in one batch.
BATCH_ROWS = 1000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class MergeReplay:
    """Encodes many distinct pieces together by replaying all merges over them.

    An inverted index leads from each merge to the places of its token pairs in all pieces. Merges are
    applied in rank order, each at all its places from left to right. Only the pairs with the touched
    neighbours are then indexed anew; if one of them has a lower rank, it goes first.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }

    def _first_pairs(self, ids: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at every place; -1 before and at the ends of pieces."""
        left, right = ids[:-1], ids[1:]
        found, places = np.unique(np.where((left < 0) | (right < 0), -1, left << 32 | right), return_inverse=True)
        known = [self.pairs.get(pair, -1) for pair in found.tolist()]
        return np.append(np.array(known, np.int64)[places], -1)

    def __call__(self, pieces: list[str]) -> list[bytes]:
        """The ids of every piece as little-endian unsigned 32-bit integers."""
        if not pieces:
            return []
        text = "\0".join(pieces).encode()
        raw = np.frombuffer(text, np.uint8)
        encoded = [piece.encode() for piece in pieces]
        lengths = np.array([len(piece) for piece in encoded])
        stops = np.cumsum(lengths + 1) - 1
        first = self.single[raw]
        first[stops[:-1]] = -1
        pair = self._first_pairs(first)
        order = np.argsort(pair, kind="stable")
        ranks, starts = np.unique(pair[order], return_index=True)
        groups = np.split(order, starts[1:])
        index = {rank: group.tolist() for rank, group in zip(ranks.tolist(), groups) if rank >= 0}
        ids = self._replay(first.tolist(), pair.tolist(), index)
        for piece, start in zip(encoded, (stops - lengths).tolist()):
            if piece in self.ranks and ids[start] != self.ranks[piece]:
                ids[start : start + len(piece)] = [self.ranks[piece]] + [-1] * (len(piece) - 1)
        kept = np.array(ids)
        ends = np.cumsum(kept >= 0)[stops - 1].tolist()
        made = kept[kept >= 0].astype("<u4").tobytes()
        return [made[4 * start : 4 * end] for start, end in zip([0, *ends], ends)]

    def _replay(self, ids: list[int], pair: list[int], index: dict[int, list[int]]) -> list[int]:
        """Apply all merges; a place inside a token or between pieces ends as -1."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids)))
        ids.append(-1)
        known, waiting = self.pairs, list(index)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            places = sorted(index.pop(rank))
            lowest = rank
            for n, at in enumerate(places):
                if pair[at] != rank:
                    continue
                right = after[at]
                following, left = after[right], before[at]
                ids[at], ids[right], pair[right], pair[at] = rank, -1, -1, -1
                after[at], before[following] = following, at
                for start, a, b in ((left, ids[left], rank), (at, rank, ids[following])):
                    if start < 0 or a < 0 or b < 0:
                        continue
                    pair[start] = made = known.get(a << 32 | b, -1)
                    if made >= 0:
                        if made in index:
                            index[made].append(start)
                        else:
                            index[made] = [start]
                            heapq.heappush(waiting, made)
                            if made < lowest:
                                lowest = made
                if lowest < rank:
                    index[rank] = index.get(rank, []) + places[n + 1 :]
                    heapq.heappush(waiting, rank)
                    break
        return ids[:-1]


class PieceIds:
    """Ids of pieces of text, each encoded once while it is remembered.

    When the pieces since the last time fill half of ``limit`` bytes, those before them are forgotten. So pieces
    that keep coming back stay. The default is ``REMEMBERED_BYTES``.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int | None = None):
        self.encode, self.limit = encode, limit or REMEMBERED_BYTES
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def of(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids by piece, as little-endian unsigned 32-bit integers, for these pieces and others."""
        if self.size > self.limit / 2:
            self.older, self.known, self.size = self.known, {}, 0
        missing, older = pieces.difference(self.known), self.older
        again = [piece for piece in missing if piece in older]
        self._remember(again, [older[piece] for piece in again])
        group, chars = [], 0
        for piece in missing.difference(again):
            group.append(piece)
            chars += len(piece)
            if chars >= TOGETHER_CHARS:
                self._learn(group)
                group, chars = [], 0
        self._learn(group)
        return self.known

    def _learn(self, pieces: list[str]) -> None:
        self._remember(pieces, list(self.encode(pieces)))

    def _remember(self, pieces: list[str], found: list[bytes]) -> None:
        self.known.update(zip(pieces, found))
        self.size += sum(map(len, pieces)) + sum(map(len, found)) + PIECE_BYTES * len(pieces)


class Remembering(PieceIds):
    """Encodes texts piece by piece, each distinct piece once while it is remembered."""

    def __init__(
        self, split: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[bytes]],
        limit: int | None = None,
    ):
        super().__init__(encode, limit)
        self.split = split

    def __call__(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        held, chars = [], 0
        for text in texts:
            held.append(self.split(text))
            chars += len(text)
            if chars >= SLICE_CHARS:
                yield from self._encoded(held)
                held, chars = [], 0
        yield from self._encoded(held)

    def _encoded(self, texts: list[list[str]]) -> list[bytes]:
        known = self.of(set().union(*texts))
        return [b"".join(map(known.__getitem__, text)) for text in texts]


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most :data:`BATCH_ROWS`."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _decoder(ranks: bytes) -> Callable[[bytes | None], bytes]:
    """Turns ids, as little-endian unsigned 32-bit integers, into the bytes they stand for."""
    found = parse_ranks(ranks)
    tokens = [b""] * (max(found.values()) + 1)
    for token, rank in found.items():
        tokens[rank] = token
    return lambda ids: b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode_bpe(
    docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None
) -> DataFrame:
    """Encode every text with a byte-level BPE rank file, without special tokens.

    Adds ``ids_col``, the ids as little-endian unsigned 32-bit integers in one binary value, and
    ``decoded_col``, if named, the bytes that these ids stand for; columns of these names are replaced. A
    null text counts as empty and has no ids. Each task replays the merges over the distinct pieces of its
    share of the corpus, a slice of texts at a time. An empty table gives no rows.
    """
    added = [ids_col, *([decoded_col] if decoded_col else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Remembering(regex.compile(SPLIT).findall, MergeReplay(parse_ranks(ranks)))
        decoder = _decoder(ranks) if decoded_col else None
        for batch in small_batches(batches):
            ids = list(encoder(text.as_py() or "" for text in batch.column(batch.num_columns - 1)))
            made = [ids, *([map(decoder, ids)] if decoder else [])]
            columns = [*batch.columns[:-1], *(pa.array(column, pa.binary()) for column in made)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], *added])

    kept = [name for name in docs.columns if name not in added]
    source = docs.select(*kept, F.col(text_col).cast("string").alias("_text"))
    schema = docs.select(*kept, *[F.lit(b"").alias(name) for name in added]).schema
    return source.mapInArrow(encode, schema)


def decode_bpe(encoded: DataFrame, ranks: bytes, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``, the UTF-8 bytes that the ids of ``ids_col`` stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(ranks)
        for batch in small_batches(batches):
            texts = pa.array((decoder(ids.as_py()) for ids in batch.column(batch.num_columns - 1)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], bytes_col])

    kept = [name for name in encoded.columns if name != bytes_col]
    schema = encoded.select(*kept).withColumn(bytes_col, F.lit(b"")).schema
    return encoded.select(*kept, F.col(ids_col).alias("_ids")).mapInArrow(decode, schema)
