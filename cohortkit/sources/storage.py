"""Scratch and output storage.

Jobs that cut lineage or publish results write under the shared folder that the cluster
names in ``spark.checkpoint.dir``; nothing is written to a machine-local folder chosen by
the library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this application's tables.

    ``spark.checkpoint.dir`` when the cluster names one. A local master (one machine) may fall
    back to the SQL warehouse folder; on a cluster that folder can be machine-local, so there
    the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = f"{warehouse.rstrip('/')}/_cohortkit_work"
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder, for one output of one run."""
    return f"{work_dir(spark)}/cohortkit/{name}-{uuid.uuid4().hex[:12]}"


def new_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path`` for the results of one run; fails if it exists."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(folder):
        raise FileExistsError(f"output folder exists: {path}")
    files.mkdirs(folder)
    return path


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the work folder and return a scan of it.

    Used where a result is both published and returned, so the plan runs once, and to cut
    the lineage of iterative jobs (the written table survives lost executors).
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
