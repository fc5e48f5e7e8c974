"""Shards of equal bytes by a histogram sort, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.sources.storage import materialize

#: Hexadecimal digits that one round adds to the probes, digits of a text's part of a key, and of a whole key.
STEP, TEXT_DIGITS, KEY_DIGITS = 2, 16, 32
#: Share of a shard by which it may miss its size to keep equal texts together.
GROUP_TOLERANCE = 0.05


def _key(*parts: Column) -> Column:
    return F.concat(*[F.lpad(F.hex(F.xxhash64(part)), 16, "0") for part in parts])


def splitters(sizes: DataFrame, shards: int, tolerance: float) -> list[str]:
    """Keys at which equal ranges of bytes begin, for shards 1, 2, ... in order.

    ``sizes`` has ``key`` (hexadecimal digits) and ``size``. The first round counts the exact bytes
    under every two-digit prefix. A splitter is done when a boundary lies within ``tolerance``
    shares of its target; otherwise the next round counts two digits deeper, but only inside the
    prefixes where splitters are still open. A splitter falls inside a group of equal texts only if both ends
    of the group are over :data:`GROUP_TOLERANCE` shares and a row away. The driver sees at most 256 counts per open splitter.
    """
    total = sizes.agg(F.sum("size")).first()[0]
    if not total:
        return []
    targets = {k: total * k / shards for k in range(1, shards)}
    done: dict[int, str] = {}
    below = {"": 0}
    digits = 0
    while targets:
        digits += STEP
        inside = sizes if digits == STEP else sizes.where(F.left("key", F.lit(digits - STEP)).isin(list(below)))
        counted = inside.groupBy(F.left("key", F.lit(digits)).alias("cell")).agg(
            F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("single"), F.max("size").alias("row")
        )
        cells: dict[str, list] = {}
        for cell in sorted(counted.collect()):
            cells.setdefault(cell["cell"][: digits - STEP], []).append(cell)
        opened = {}
        for k, target in list(targets.items()):
            start = max((p for p in below if below[p] <= target), key=lambda p: (below[p], p))
            at = below[start]
            for cell in cells[start]:
                if at + cell["size"] >= target:
                    break
                at += cell["size"]
            after = at + cell["size"]
            near, edge = min((target - at, cell["cell"]), (after - target, _next(cell["cell"])))
            whole = digits == TEXT_DIGITS and near <= GROUP_TOLERANCE * total / shards + cell["row"]
            if near <= tolerance * total / shards or whole or cell["single"] or digits == KEY_DIGITS:
                done[k] = edge
                del targets[k]
            else:
                opened[cell["cell"]] = at
        below = opened
    return [done[k] for k in sorted(done)]


def _next(prefix: str) -> str:
    """The first key after all that start with ``prefix``."""
    after = int(prefix, 16) + 1
    return "~" if after == 16 ** len(prefix) else f"{after:0{len(prefix)}X}"


def shard_by_bytes(
    docs: DataFrame, size: Column, shards: int, id_col: str, text_col: str, tolerance: float = 0.01
) -> DataFrame:
    """Deal rows into ``shards`` shards of nearly equal bytes, in one exchange.

    Adds ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0), replacing columns of
    these names. Rows are ordered by a hash of the text, then of the id, so equal texts are
    neighbours and share a shard, except where a shard has to end inside a larger group. Shards are equal up to
    ``tolerance`` of a share, or :data:`GROUP_TOLERANCE` beside such a group, plus one row on either side.
    Slots are counted in 256 parts of each shard, so no task holds a whole one. Null texts and ids count as one value;
    rows with equal text and id stay together.
    """
    keyed = docs.withColumn("_key", _key(F.col(text_col), F.col(id_col)))
    sizes = materialize(keyed.select(F.col("_key").alias("key"), size.cast("long").alias("size")), "sizes")
    starts = F.lit(splitters(sizes, shards, tolerance)).cast("array<string>")

    def dealt(rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with their shard, and a part of it that depends on the id."""
        shard = F.size(F.filter(starts, lambda start: start <= F.col(key)))
        return rows.withColumn("shard", shard).withColumn("_part", F.substring(key, TEXT_DIGITS + 1, 2))

    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt(sizes, "key").groupBy("shard", "_part").count()
    offsets = parts.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_key")).cast("long") - 1
    kept = [name for name in docs.columns if name not in ("shard", "slot")]
    return (
        dealt(keyed, "_key")
        .withColumn("_place", place)
        .join(F.broadcast(offsets), ["shard", "_part"])  # at most 256 rows a shard
        .select(*kept, "shard", (F.col("_before") + F.col("_place")).alias("slot"))
    )
