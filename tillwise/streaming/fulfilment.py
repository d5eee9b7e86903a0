"""Order fulfilment tracking: current order state, and alerts for SLA breaches.

Both jobs keep a few min/max aggregates per order in Spark's state store. These are unaffected by
duplicate or out-of-order events, and allow partial aggregation before the shuffle.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.columns import is_true
from tillwise.functions.dates import seconds_between, shift_time
from tillwise.model import CANCELLED, DELIVERED, PROCESSING, RETURNED, SHIPPED
from tillwise.reports import feed
from tillwise.scratch import ScratchTable, materialize
from tillwise.sources.tables import TableFolder, TableWrite
from tillwise.streaming.runner import Pace, start_publishing, read_feed_stream

FULFILMENT_SLA = timedelta(hours=72)
HANDLED_STATUSES = (SHIPPED, DELIVERED, CANCELLED, RETURNED)

_STATE_SCHEMA = (
    "order_id string, status string, last_event_id bigint, placed_at timestamp, "
    "shipped_at timestamp, delivered_at timestamp, seconds_to_deliver bigint"
)
_ALERT_SCHEMA = "order_id string, placed_at timestamp, deadline timestamp"


def _first_event_time(*statuses: str) -> Column:
    return F.min(when(col("status").isin(*statuses), col("event_time")))


def start_order_state(
    spark: SparkSession, feed_dir: str, output_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert each order's latest status and fulfilment times into the ``order_state`` table."""
    latest_event = F.max(struct(*feed.EVENT_ORDER, "status"))
    order_updates = (
        read_feed_stream(spark, feed_dir, pace)
        .groupBy("order_id")
        .agg(
            latest_event["status"].alias("status"),
            latest_event["event_id"].alias("last_event_id"),
            _first_event_time(PROCESSING).alias("placed_at"),
            _first_event_time(SHIPPED).alias("shipped_at"),
            _first_event_time(DELIVERED).alias("delivered_at"),
        )
        .withColumn("seconds_to_deliver", seconds_between("placed_at", "delivered_at"))
    )

    def upsert(tables: TableFolder, orders: DataFrame) -> list[TableWrite]:
        return [
            TableWrite(
                "order_state", materialize(orders, tables.spark), upsert_key="order_id"
            )
        ]

    return start_publishing(spark, order_updates, output_dir, pace, upsert)


def read_order_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current order state, with one row per order seen in the feed."""
    return TableFolder(spark, output_dir).read_or_empty("order_state", _STATE_SCHEMA)


def start_unshipped_alerts(
    spark: SparkSession, feed_dir: str, output_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Append one row to ``alerts`` for each order not handled within ``FULFILMENT_SLA``.

    Late events are ignored. An unhandled order stays in ``pending`` until the feed has advanced so
    far past its deadline that any event which could still resolve it would be late.
    """
    order_updates = (
        read_feed_stream(spark, feed_dir, pace)
        .filter(~feed.is_late())
        .groupBy("order_id")
        .agg(
            _first_event_time(PROCESSING).alias("placed_at"),
            _first_event_time(*HANDLED_STATUSES).alias("handled_at"),
            F.max(unix_micros("event_time")).alias("happened"),
            F.max(unix_micros("received_at")).alias("received"),
        )
        .withColumn("deadline", shift_time("placed_at", FULFILMENT_SLA))
    )
    return start_publishing(spark, order_updates, output_dir, pace, _generate_alerts)


def _generate_alerts(tables: TableFolder, orders: DataFrame) -> Iterator[TableWrite]:
    high_watermarks = {
        key: greatest(F.max(key), lit(tables.notes.get(key)))
        for key in ("happened", "received")
    }
    order_updates = ScratchTable(orders, tables.spark, **high_watermarks)
    tables.notes.update(order_updates.metrics)
    meets_sla = is_true(col("handled_at") <= col("deadline"))
    pending = tables.read_or_empty("pending", _ALERT_SCHEMA).join(
        order_updates.rows, "order_id", "left_anti"
    )
    unhandled = pending.unionByName(
        order_updates.rows.filter(col("deadline").isNotNull() & ~meets_sla).select(
            *pending.columns
        )
    )
    is_final = _is_past_deadline(tables, "happened") & _is_past_deadline(
        tables, "received"
    )
    alerted = tables.read_or_empty("alerted_orders", "order_id string")
    new_alerts = materialize(
        unhandled.filter(is_final).join(alerted, "order_id", "left_anti")
    )
    yield TableWrite("alerts", new_alerts, append=True)
    yield TableWrite(
        "alerted_orders", new_alerts.select("order_id"), upsert_key="order_id"
    )
    yield TableWrite("pending", unhandled.filter(~is_final))


def _is_past_deadline(tables: TableFolder, watermark_key: str) -> Column:
    """Check whether the given high watermark is more than the allowed delay past the deadline."""
    cutoff_micros = unix_micros(shift_time("deadline", feed.ALLOWED_DELAY))
    return is_true(cutoff_micros < lit(tables.notes.get(watermark_key)))


def read_unshipped_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the unhandled orders overdue by more than the allowed delay as of the latest event.

    These are normally just the rows of ``alerts``. If a sender's clock runs ahead of the
    receiver's, they can also include pending orders that are overdue by event time but not final.
    """
    tables = TableFolder(spark, output_dir)
    overdue = tables.read_or_empty("pending", _ALERT_SCHEMA).filter(
        _is_past_deadline(tables, "happened")
    )
    return tables.read_or_empty("alerts", _ALERT_SCHEMA).unionByName(overdue)
