"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``edges`` has two columns ``a`` and ``b`` with ids of one sortable type, numbers or structs; direction,
    repeats and self-links do not matter, and links with a null end are ignored. Returns ``(node, component)`` for every id
    that is linked to a smaller one; an id that is absent is the smallest of its component.

    Each round hangs every id under the smallest neighbour it can see, so path lengths shrink
    geometrically. Only the link table moves: minima combine map-side, and the joins are
    equi-joins, which adaptive execution splits when one id has very many links. Every round is
    written to the shared work folder, so a lost executor repeats one round at most.
    """
    links = materialize(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .where("a is not null and b is not null and node <> parent")
        .distinct(),
        "links",
    )
    state = _fingerprint(links)
    while state[0]:
        links = materialize(_small_star(_large_star(links)), "links")
        before, state = state, _fingerprint(links)
        if before == state:
            break
    return links.select("node", F.col("parent").alias("component"))


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("node").alias("at")).agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Every id moves from its parent to the smallest neighbour of that parent."""
    return (
        links.join(_lowest(links), F.col("parent") == F.col("at"), "left")
        .select("node", F.coalesce("lowest", "parent").alias("parent"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Every id and its other parents move under the smallest of its parents."""
    return (
        links.join(_lowest(links), F.col("node") == F.col("at"))
        .select(F.explode(F.array("node", "parent")).alias("node"), F.col("lowest").alias("parent"))
        .where("node <> parent")
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first())
