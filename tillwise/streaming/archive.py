"""Deduplicated archive of the order feed, partitioned by event day.

A duplicate can arrive at any time, so no watermark could bound Spark's deduplication state.
Instead, each micro-batch is anti-joined against the archive partitions for its event days. This
also makes retries idempotent: a replayed batch appends only the missing events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, count_if
from pyspark.sql.types import BooleanType, DateType, StructType
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.dates import seconds_between, utc_day
from tillwise.model import ORDER_FEED_SCHEMA
from tillwise.reports.feed import is_late
from tillwise.scratch import ScratchTable
from tillwise.sources.files import Location
from tillwise.streaming.runner import Pace, start_foreach_batch, read_feed_stream

ARCHIVE_SCHEMA = (
    StructType([*ORDER_FEED_SCHEMA])
    .add("late", BooleanType())
    .add("event_day", DateType())
)


def start_feed_archive(
    spark: SparkSession, feed_dir: str, output_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Archive each raw event once under ``events/``, flagging late arrivals."""
    archive_dir = f"{output_dir}/events"
    Location(spark, archive_dir).make_folder()

    def append_new_events(batch: DataFrame, _batch_id: int) -> None:
        flagged = batch.withColumns(
            {"late": is_late(), "event_day": utc_day("event_time")}
        )
        staged = ScratchTable(
            flagged, spark, days=collect_set(col("event_day").cast("string"))
        )
        partition_glob = "event_day={" + ",".join(staged.metrics["days"]) + "}"
        new_events = staged.rows.dropDuplicates(["event_id"])
        if partitions := Location(spark, archive_dir).children(partition_glob):
            archived = spark.read.schema(ORDER_FEED_SCHEMA).parquet(
                *(f"{archive_dir}/{day}" for day in partitions)
            )
            new_events = new_events.join(archived, "event_id", "left_anti")
        new_events.hint("rebalance", "event_day").write.parquet(
            archive_dir, "append", "event_day"
        )

    return start_foreach_batch(
        spark,
        read_feed_stream(spark, feed_dir, pace),
        output_dir,
        pace,
        append_new_events,
    )


def read_feed_archive(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the archived events."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{output_dir}/events")


def summarize_feed_delays(archived: DataFrame) -> DataFrame:
    """Return event, order and late-event counts and the maximum delay for each event day."""
    return archived.groupBy("event_day").agg(
        count("*").alias("events"),
        count_distinct("order_id").alias("orders"),
        count_if("late").alias("late_events"),
        F.max(seconds_between("event_time", "received_at")).alias("max_delay_seconds"),
    )
