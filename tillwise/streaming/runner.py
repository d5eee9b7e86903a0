"""Shared streaming utilities: source readers and exactly-once micro-batch processing.

Every job has a ``start_...(spark, source_dir, output_dir, pace)`` that returns the running query
and a ``read_...(spark, output_dir)`` that returns its current result. Tables and checkpoint are
both stored under ``output_dir``, so restarting a job with the same directory resumes it.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillwise import scratch
from tillwise.model import ORDER_FEED_SCHEMA
from tillwise.session import (
    apply_defaults,
    fit_partitions_to_cores,
    fork,
    enable_adaptive_execution,
)
from tillwise.sources.tables import TableFolder, TableWrite

_STREAM_SETTINGS = {
    # Use RocksDB because per-order state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job depends on a Spark watermark, so no-data micro-batches would produce no output.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

BatchTransform = Callable[[TableFolder, DataFrame], Iterable[TableWrite]]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming job.

    With an ``interval`` such as ``"5 minutes"`` the job keeps running; without one it processes
    the available files and stops. ``max_batch_bytes`` splits a backlog into multiple micro-batches.
    """

    interval: str | None = None
    max_batch_bytes: int | None = None


def create_stream_reader(spark: SparkSession, pace: Pace) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age."""
    enable_adaptive_execution(spark)
    session = fork(spark)
    apply_defaults(session, _STREAM_SETTINGS)
    fit_partitions_to_cores(session)
    reader = session.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if pace.max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", pace.max_batch_bytes)
    return reader


def read_feed_stream(spark: SparkSession, feed_dir: str, pace: Pace) -> DataFrame:
    """Read the order feed as a stream of Parquet files."""
    return create_stream_reader(spark, pace).schema(ORDER_FEED_SCHEMA).parquet(feed_dir)


def start_foreach_batch(
    spark: SparkSession,
    stream: DataFrame,
    output_dir: str,
    pace: Pace,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, and free its scratch space afterwards."""

    def process_batch_in_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch.scope(spark):
            process_batch(batch, batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch_in_scope)
        .start()
    )


def start_publishing(
    spark: SparkSession,
    stream: DataFrame,
    output_dir: str,
    pace: Pace,
    transform: BatchTransform,
) -> StreamingQuery:
    """Publish the writes that ``transform`` derives from each micro-batch, exactly once.

    The batch ID is committed atomically with the tables. A batch that Spark retries after a
    restart is either skipped or sees the tables as they were before it. ``transform`` must read
    its batch exactly once, which it does by materializing it.
    """
    tables = TableFolder(spark, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > tables.notes.get("batch_id", -1):
            tables.publish(*transform(tables, batch), batch_id=batch_id)
        else:
            # A skipped batch must still be consumed for the state store to advance.
            batch.write.save(format="noop", mode="append")

    return start_foreach_batch(spark, stream, output_dir, pace, process_batch)
