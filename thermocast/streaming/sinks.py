"""Sinks for streaming results that a restart neither loses nor repeats.

Appends go to the Parquet file sink, whose metadata log commits each
micro-batch's files once; batch readers of the folder see only committed
files.

Running aggregates are emitted in update mode and appended by ``foreachBatch``
with the number of their micro-batch. Each emitted row is the full current
value of its key, so the current state is, per key, the row of the highest
number (``read_latest``). A micro-batch that is replayed after a failure has the
same number and rows, and having them twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermocast.sources.tables import read_written


def append_states(target: str):
    """A ``foreachBatch`` function that adds each micro-batch's rows to ``target``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(target)

    return write


def read_latest(spark: SparkSession, target: str, keys: list[str], schema: str) -> DataFrame:
    """Current state in ``target``: per key, the row of the latest micro-batch; none before the first."""
    states = read_written(spark, target, f"{schema}, batch_id BIGINT")
    columns = [c for c in states.columns if c != "batch_id"]
    latest = states.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in columns if c not in keys]), F.col("batch_id")).alias("_v"))
    found = latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in columns])
    return found if keys else found.where(F.col("_v").isNotNull())


def run_available(query_builder, checkpoint: str, query_name: str | None = None) -> StreamingQuery:
    """Start a ``DataStreamWriter`` that processes what has arrived, then stops.

    ``availableNow`` splits the backlog into micro-batches by the source's
    limits and stops once it is consumed; progress is kept in
    ``checkpoint``, so the next run starts where this one ended.
    """
    w = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
