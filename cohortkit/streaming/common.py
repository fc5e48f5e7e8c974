"""Stream sources, sinks and draining helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortkit.sources.tables import read_table


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a stream of its Parquet files.

    The table may be one file or a folder of part files. The braces make the path a pattern, which
    file streams accept for both.
    """
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}}}.parquet")


#: Parts into which the rows of each join key of a stream are dealt.
SALTS = 8


def spread_join(stream: DataFrame, static: DataFrame, key: str, *spread: str | Column, salts: int = SALTS) -> DataFrame:
    """Inner join of a stream with a static table on ``key``, with every key's rows dealt over ``salts`` parts.

    A hot key of a batch table is split when its size is seen; streams are planned before that. So rows of the
    stream take a part by a hash of ``spread``, columns that differ between the rows of a key, and each static
    row is there once for every part.
    """
    parts = static.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = stream.withColumn("_part", F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
    return dealt.join(parts, [key, "_part"]).drop("_part")


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query over everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class UpdateLog:
    """Sink for a streaming aggregation in update mode: an append-only log of updated rows.

    Every micro-batch appends its updated rows tagged with the batch id; the current table is
    each key's row from its latest batch. A micro-batch that is replayed after a failure
    appends the same rows again, which changes nothing, so the sink is idempotent.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
            self.path
        )

    def current(self, spark: SparkSession, keys: list[str], schema: str) -> DataFrame:
        try:
            log = spark.read.parquet(self.path)
        except Exception as exc:  # nothing written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], schema)
            raise
        values = [c for c in log.columns if c not in keys and c != "batch_id"]
        latest = log.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
        )
        return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


class BatchLog:
    """Sink that keeps what every micro-batch of a stream adds.

    Each micro-batch is stored in a folder of its own, which only its commit makes count. One that is replayed
    after a failure is stored again, but counts once.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.path}/{uuid.uuid4().hex}"
        batch.write.parquet(folder)
        commit = batch.sparkSession.createDataFrame([(batch_id, folder)], "batch_id bigint, folder string")
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def batches(self, spark: SparkSession) -> list[DataFrame]:
        """The rows of every committed micro-batch."""
        try:
            commits = spark.read.parquet(f"{self.path}/commits").collect()
        except AnalysisException as exc:  # nothing committed yet
            if exc.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return [spark.read.parquet(folder) for folder in dict(sorted(map(tuple, commits))).values()]
