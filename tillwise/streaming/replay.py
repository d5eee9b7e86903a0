"""Backfills that replay archived input through a streaming job.

The input is split into batches of files (deliveries), which are moved one at a time into ``_inbox``
under the job's output directory. The job is started after each and resumes from its checkpoint.
Replaying into the same directory again delivers only the input missing from the inbox, so a replay
can be interrupted, rerun or extended.
"""

import math
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    percentile_approx,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.sources.csv_files import restore_export
from tillwise.sources.files import Location

# By default, the number of deliveries is derived from the input row count.
ROWS_PER_DELIVERY = 1_000_000_000
MIN_DELIVERIES = 2

StartJob = Callable[[SparkSession, str, str], StreamingQuery]


def replay_feed(
    events: DataFrame, start: StartJob, output_dir: str, deliveries: int | None = None
) -> None:
    """Replay stored events through a job, in deliveries of roughly equal size.

    Deliveries, and the files within each, are ordered by ``received_at``.
    """
    inbox = _Inbox(events.sparkSession, output_dir)
    if inbox.deliveries:
        events = events.join(
            inbox.read("parquet", "event_id long"), "event_id", "left_anti"
        )
    deliveries = deliveries or _get_delivery_count(events)
    received_micros = unix_micros("received_at")
    percentiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = (
        events.agg(percentile_approx(received_micros, percentiles)).first()[0] or []
    )
    delivery_index = sum(
        ((received_micros > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    # Salt the range key with the position to avoid skew from heavily duplicated events.
    ordered = events.withColumns(
        {"delivery": delivery_index, "position": monotonically_increasing_id()}
    )
    ordered = ordered.repartitionByRange("received_at", "position").drop("position")
    inbox.deliver(ordered.write.partitionBy("delivery").parquet, start)


def replay_export(
    lines: DataFrame, start: StartJob, output_dir: str, deliveries: int | None = None
) -> None:
    """Replay the files of an archived CSV export through a job."""
    inbox = _Inbox(lines.sparkSession, output_dir)
    if inbox.deliveries:
        delivered_lines = inbox.read(
            "text", "value string, table_name string, file_name string"
        )
        delivered_files = (
            delivered_lines.select("table_name", "file_name").fillna("").distinct()
        )
        lines = lines.join(delivered_files, delivered_files.columns, "left_anti")
    deliveries = deliveries or _get_delivery_count(lines)
    inbox.deliver(
        lambda staging_dir: restore_export(lines, staging_dir, deliveries), start
    )


def _get_delivery_count(df: DataFrame) -> int:
    return max(MIN_DELIVERIES, math.ceil(df.count() / ROWS_PER_DELIVERY))


class _Inbox:
    """The source directory of a replayed job, and the number of ``deliveries`` made to it."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output_dir = output_dir
        self._folder = f"{output_dir}/_inbox"
        inbox = Location(spark, self._folder)
        if Location(spark, f"{output_dir}/_checkpoint").exists() and not inbox.exists():
            raise FileExistsError(
                f"{output_dir} belongs to a job that watches another folder"
            )
        inbox.make_folder()
        self.deliveries = len(inbox.children("delivery=*"))

    def read(self, format: str, schema: str) -> DataFrame:
        return self._spark.read.load(self._folder, format, schema)

    def deliver(self, write: Callable[[str], None], start: StartJob) -> None:
        """Stage numbered deliveries with ``write``, then move each to the inbox and run the job."""
        staging_dir = f"{self._output_dir}/_waiting-{uuid.uuid4().hex}"
        try:
            write(staging_dir)
            names = Location(self._spark, staging_dir).children("delivery=*")
            for name in sorted(names, key=lambda name: int(name.partition("=")[2])):
                self._move_in(f"{staging_dir}/{name}")
                start(self._spark, self._folder, self._output_dir).awaitTermination()
            if not names:
                start(self._spark, self._folder, self._output_dir).awaitTermination()
        finally:
            Location(self._spark, staging_dir).delete()

    def _move_in(self, delivery_dir: str) -> None:
        # Spark orders a backlog by file modification time, at millisecond resolution.
        for name in Location(self._spark, delivery_dir).children("part-*"):
            Location(self._spark, f"{delivery_dir}/{name}").touch()
            time.sleep(0.001)
        Location(self._spark, delivery_dir).move_to(
            f"{self._folder}/delivery={self.deliveries}"
        )
        self.deliveries += 1
