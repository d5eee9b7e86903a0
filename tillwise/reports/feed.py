"""Latest order state and order status history, derived from the order event feed.

Events may be late, out of order or duplicated. An order's events are ordered by
``event_time`` and then by ``event_id``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    count,
    desc,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from tillwise.functions.columns import is_true, zero_if_null
from tillwise.functions.dates import shift_time
from tillwise.functions.money import EXACT_DECIMAL_TYPE, round_to_cents, line_revenue
from tillwise.model import SCHEMAS
from tillwise.operators.frames import union_by_name
from tillwise.operators.ranking import group_spans, with_position
from tillwise.scratch import ScratchTable

# An event is late if received_at exceeds event_time by more than this.
ALLOWED_DELAY = timedelta(hours=24)

# Skew threshold: the history of an order with more events than this is computed across tasks.
MAX_EVENTS_PER_TASK = 100_000

EVENT_ORDER = ("event_time", "event_id")


def is_late() -> Column:
    """Return whether the event was received more than ``ALLOWED_DELAY`` after its event time."""
    return col("received_at") > shift_time("event_time", ALLOWED_DELAY)


def event_value(*, round_lines: bool = False) -> Column:
    """Sum the revenue of an event's order lines. Null arrays, elements and revenues count as 0."""

    def add_line_revenue(acc: Column, line: Column) -> Column:
        revenue = zero_if_null(line_revenue(line))
        return (acc + (round_to_cents(revenue) if round_lines else revenue)).cast(
            EXACT_DECIMAL_TYPE
        )

    return zero_if_null(
        aggregate("order_lines", lit(0).cast(EXACT_DECIMAL_TYPE), add_line_revenue)
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per order. Spark deduplicates within each task before the shuffle."""
    latest_first_window = Window.partitionBy("order_id").orderBy(
        *map(desc, EVENT_ORDER)
    )
    ranked = events.withColumn("age", row_number().over(latest_first_window))
    return ranked.filter(col("age") == 1).drop("age")


def filter_newer_events(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the ``incoming`` events that are newer than the ``existing`` row for their order.

    The existing row is attached as the ``previous`` struct, which is null for a new order. An
    existing row with no event is older than any event. ``existing`` may be very large, so it is
    first semi-joined to ``incoming``, which should be a materialized table of latest events.
    """
    matched = existing.join(incoming, "order_id", "left_semi")
    previous = matched.select("order_id", struct("*").alias("previous"))
    previous_sort_key = struct(
        *(col("previous")[name].alias(name) for name in EVENT_ORDER)
    )
    is_stale = is_true(struct(*EVENT_ORDER) <= previous_sort_key)
    return incoming.join(previous, "order_id", "left").filter(~is_stale)


def events_to_orders(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Project events onto the orders schema, plus ``extra_cols``."""
    return events.select(*SCHEMAS["orders"].names, *extra_cols)


def events_to_order_items(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each event's order lines into the order items schema, plus ``extra_cols``."""
    lines = events.select("order_id", *extra_cols, inline(array_compact("order_lines")))
    return lines.select(*SCHEMAS["order_items"].names, *extra_cols)


def order_status_history(
    events: DataFrame, max_events_per_task: int = MAX_EVENTS_PER_TASK
) -> DataFrame:
    """Build each order's status history (SCD Type 2) for point-in-time reporting.

    A status period runs from its first event to the start of the next; the last is open-ended.
    """
    events = events.filter(col("status").isNotNull()).select(
        "order_id", *EVENT_ORDER, "status"
    )
    skewed_orders = ScratchTable(
        events.groupBy("order_id").count().filter(col("count") > max_events_per_task),
        orders=count("*"),
    )
    if skewed_orders.metrics["orders"]:
        histories = [
            _periods_by_window(
                events.join(skewed_orders.rows, "order_id", "left_anti")
            ),
            _periods_by_position(
                events.join(skewed_orders.rows, "order_id", "left_semi")
            ),
        ]
    else:
        histories = [_periods_by_window(events)]
    columns = (
        "order_id",
        "step_no",
        "status",
        col("event_time").alias("valid_from"),
        "valid_to",
    )
    return union_by_name(history.select(*columns) for history in histories)


def _periods_by_window(events: DataFrame) -> DataFrame:
    order_window = Window.partitionBy("order_id").orderBy(*EVENT_ORDER)
    is_unchanged = col("status").eqNullSafe(lag("status").over(order_window))
    period_starts = events.withColumn("unchanged", is_unchanged).filter(
        ~col("unchanged")
    )
    return period_starts.withColumns(
        {
            "step_no": row_number().over(order_window).cast("long"),
            "valid_to": lead("event_time").over(order_window),
        }
    )


def _periods_by_position(events: DataFrame) -> DataFrame:
    """Compute status periods with a distributed sort and row-number self-joins, not lag/lead."""
    position = col("position")
    step_no = col("step_no")
    numbered = with_position(events.distinct(), ["order_id", *EVENT_ORDER])
    lagged = numbered.select("order_id", "status", (position + 1).alias("position"))
    period_starts = numbered.join(lagged, lagged.columns, "left_anti").drop("position")
    period_starts = with_position(period_starts, ["order_id", *EVENT_ORDER])
    steps = period_starts.join(
        group_spans(period_starts, "order_id"), "order_id"
    ).withColumn("step_no", position - col("first_position") + 1)
    period_ends = steps.select(
        "order_id", (step_no - 1).alias("step_no"), col("event_time").alias("valid_to")
    )
    return steps.join(period_ends, ["order_id", "step_no"], "left")
