"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest mean that is inverted at once; a larger one is a sum of independent parts.
MOST = 32.0
#: Most sources whose rates are sent to every task (about 1 KB each).
BROADCAST_SOURCES = 20_000


def temperature_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """Weights that grow as size to a power: 1 keeps the shares, 0 makes all sources equal."""
    return sizes.withColumn("weight", F.pow("size", F.lit(exponent)))


def _uniform(*parts: Column) -> Column:
    """A repeatable uniform number in [0, 1) that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... until the rest can't be drawn.

    ``mean`` must not exceed :data:`MOST`.
    """
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * mean / k
        return F.struct(p.alias("p"), (s["sum"] + p).alias("sum"), F.array_append(s["steps"], s["sum"] + p).alias("steps"))

    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["steps"])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    exponent: float = 0.7,
    budget: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """Repeat documents so that sources reach target shares of the text, in shuffled order.

    ``weights`` has ``source`` and ``weight``, any positive numbers; sources without one are
    left out, and so are those with weight 0. By default weights are the source's characters to the
    power of ``exponent``. The mix has about ``budget`` times the characters of the input.

    Many documents are never drawn: of a source with repetition rate r, a share of exp(-r). The rate grows
    in proportion to ``budget`` and is equal to it where the mix keeps a source's share of the text. Such
    sources lose 37% of their documents with a budget of 1, 14% with 2 and 5% with 3; sources whose share
    grows lose fewer, the others more.

    Every document is drawn a Poisson number of times, whose mean is its source's repetition
    rate; the number depends on seed, source and id alone, so reruns agree. Copies are dealt to
    partitions by a hash and sorted by it, which is a shuffle of the whole mix. Returns the input
    columns and ``copy``, counted from 1, which replaces a column of that name. A null source is a source of its own, null texts have no
    characters, and rows with equal ids are drawn alike. Without any characters nothing is drawn.
    """
    name = F.struct(F.col(source_col).alias("source"))
    sizes = docs.groupBy(name.alias("_source")).agg(
        F.sum(F.length(F.coalesce(text_col, F.lit("")))).cast("double").alias("size")
    )
    if weights is None:
        sizes = temperature_weights(sizes, exponent)
    else:
        sizes = sizes.join(weights.select(F.struct("source").alias("_source"), "weight"), "_source")
    sizes = sizes.where("size > 0 and weight > 0")
    everything = sizes.agg(F.count(F.lit(1)).alias("sources"), F.sum("weight").alias("weights")).first()
    total = docs.select(F.sum(F.length(text_col))).first()[0] or 0
    rate = F.col("weight") / F.lit(everything["weights"]) * F.lit(float(budget * total)) / F.col("size")
    rates = sizes.withColumn("_parts", F.ceil(rate / MOST).cast("int")).select(
        "_source", "_parts", poisson_steps(rate / F.col("_parts")).alias("_steps")
    )
    if everything["sources"] <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    def drawn(part: Column) -> Column:
        chance = _uniform(F.lit(seed), F.col(source_col), F.col(id_col), part)
        return F.size(F.filter("_steps", lambda step: step <= chance))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), lambda n, part: n + drawn(part))
    return (
        docs.withColumn("_source", name)
        .join(rates, "_source")
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_place", F.xxhash64(F.lit(seed), F.col(id_col), "copy", F.col(source_col)))
        .repartition("_place")
        .sortWithinPartitions("_place")
        .select(*[name for name in docs.columns if name != "copy"], "copy")
    )
