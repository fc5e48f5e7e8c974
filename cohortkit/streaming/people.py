"""Person lines joined to the address table as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.parsing import addresses, persons
from cohortkit.plans.common import job_dir
from cohortkit.plans.people import PEOPLE_CTES_SQL
from cohortkit.sources.tables import PERSON_LINES, address_lines
from cohortkit.streaming.common import drain, spread_join, stream_table


def person_join_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join arriving person lines to the static address table, emitting places as they come.

    The persons of a hot address key are dealt over several tasks. A stateless stream-static join into a file sink: the sink's commit log and the stream
    checkpoint make the output exactly-once across restarts. Returns the rows written so far:
    ``address_id, person_id, name, address``.
    """
    out = job_dir(spark, out_dir, "person_join_stream")
    stream = persons(stream_table(spark, data_dir, PERSON_LINES))
    places = addresses(address_lines(spark, data_dir))
    joined = spread_join(stream, places.select("address_id", "address"), "address_id", "file", "line_no").select(
        "address_id", "person_id", "name", "address"
    )
    drain(joined.writeStream.format("parquet").option("path", f"{out}/joined"), f"{out}/checkpoints/joined")
    return spark.read.parquet(f"{out}/joined").select("address_id", "person_id", "name", "address")


PERSON_JOIN_STREAM_SQL = f"""
WITH {PEOPLE_CTES_SQL}
SELECT address_id, person_id, name, address FROM joined
"""
