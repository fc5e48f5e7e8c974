"""Ranking and ordering without funnelling all rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.sources.storage import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def dense_rank_desc(df: DataFrame, value: str, rank: str = "rank") -> DataFrame:
    """Add ``rank``: the dense rank of ``value``, highest first; equal values share a rank.

    The distinct values are range-partitioned and sorted, each partition numbers its own rows,
    and a partition's offset is the count of values in the partitions before it. Only one
    count per partition reaches a window, so no task ever holds all rows.
    """
    values = df.select(value).distinct()
    ordered = values.repartitionByRange(F.col(value).desc()).sortWithinPartitions(
        F.col(value).desc()
    )
    numbered = ordered.select(
        value,
        F.shiftright(F.monotonically_increasing_id(), _LOCAL_BITS).alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    )
    # The numbering is non-deterministic across recomputation, so write it once.
    numbered = materialize(numbered, "dense-rank")
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    ranks = numbered.join(F.broadcast(offsets), "_part").select(
        value, (F.col("_offset") + F.col("_local") + 1).alias(rank)
    )
    return df.join(ranks, value)
