"""Apply order changes incrementally instead of doing a full reload.

Each order is upserted from its latest event, and the event's lines replace all items with that
order id. Both jobs rewrite only the affected month partitions.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, count, struct, when

from tillwise import scratch
from tillwise.functions.columns import total, zero_if_null
from tillwise.functions.dates import year_month
from tillwise.functions.money import round_to_cents, line_revenue
from tillwise.model import ORDER_MONTH, Shop
from tillwise.plans.layout import build_clustered_write, with_order_month
from tillwise.reports import feed, sales
from tillwise.sources.store import read_shop
from tillwise.sources.tables import TableFolder, TableWrite

# Tracks the last event applied to each order and whether the feed inserted the order.
_APPLIED_TABLE = "applied_events"
_APPLIED_SCHEMA = (
    "order_id string, event_time timestamp, event_id bigint, inserted boolean"
)

_MONTHLY_REVENUE_TABLE = "monthly_revenue"


def upsert_orders(events: DataFrame, store_dir: str) -> None:
    """Merge a batch of feed events into a store that ``layout`` has clustered or bucketed.

    An event no newer than the last one applied to its order is ignored, so batches may be replayed,
    overlap or arrive out of order. Orders and items are updated in a single atomic commit.
    """
    store = TableFolder(events.sparkSession, store_dir)
    orders = store.read("orders")
    if ORDER_MONTH not in orders.columns:
        raise ValueError(
            f"{store_dir} must be clustered by month before orders can be merged in"
        )
    existing_orders = orders.select("order_id", struct(ORDER_MONTH).alias("stored"))
    with scratch.scope(store.spark):
        latest_events = scratch.materialize(feed.latest_events(events))
        new_events = feed.filter_newer_events(
            latest_events, store.read_or_empty(_APPLIED_TABLE, _APPLIED_SCHEMA)
        )
        # Orphaned items are stored in the null month partition. A new order's stored month is also
        # null, so that partition is rewritten when the order arrives.
        changes = scratch.ScratchTable(
            with_order_month(new_events).join(
                existing_orders.join(latest_events, "order_id", "left_semi"),
                "order_id",
                "left",
            ),
            moves=collect_set(array(f"stored.{ORDER_MONTH}", ORDER_MONTH)),
        )
        months = {
            month for month_pair in changes.metrics["moves"] for month in month_pair
        }
        if not months:
            return

        def build_merge_write(table: str, updates: DataFrame) -> TableWrite:
            unchanged = store.read(table, months).join(
                changes.rows, "order_id", "left_anti"
            )
            return build_clustered_write(
                table, unchanged.unionByName(updates), months, store.buckets(table)
            )

        inserted = coalesce("previous.inserted", col("stored").isNull()).alias(
            "inserted"
        )
        applied_events = changes.rows.select("order_id", *feed.EVENT_ORDER, inserted)
        store.publish(
            build_merge_write(
                "order_items", feed.events_to_order_items(changes.rows, ORDER_MONTH)
            ),
            build_merge_write(
                "orders", feed.events_to_orders(changes.rows, ORDER_MONTH)
            ),
            TableWrite(_APPLIED_TABLE, applied_events, upsert_key="order_id"),
        )


def read_merged_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return every stored order with its line count, units and change type from the feed."""
    shop = read_shop(spark, store_dir).declared()
    applied_events = TableFolder(spark, store_dir).read_or_empty(
        _APPLIED_TABLE, _APPLIED_SCHEMA
    )
    item_totals = shop.order_items.groupBy("order_id").agg(
        count("*").alias("line_count"), F.sum("quantity").alias("units")
    )
    inserted = col("inserted")
    change_type = (
        when(inserted, "inserted").when(~inserted, "updated").otherwise("kept")
    )
    return (
        shop.orders.join(item_totals, "order_id", "left")
        .join(applied_events, "order_id", "left")
        .select(
            *shop.orders.columns,
            zero_if_null("line_count").alias("line_count"),
            zero_if_null("units").alias("units"),
            change_type.alias("change"),
        )
    )


def write_monthly_revenue(shop: Shop, output_dir: str) -> DataFrame:
    """Publish revenue for every month that has an order, partitioned by month."""
    catalog = TableFolder(shop.spark, output_dir)
    monthly = _monthly_revenue(_order_values(shop.orders, shop.order_items))
    catalog.publish(
        TableWrite(_MONTHLY_REVENUE_TABLE, monthly, partition_by="year_month"),
        refreshed_months=[],
    )
    return catalog.read(_MONTHLY_REVENUE_TABLE)


def refresh_changed_months(shop: Shop, events: DataFrame, output_dir: str) -> DataFrame:
    """Recompute the partitions of a ``write_monthly_revenue`` table affected by order changes.

    ``events`` must be the full feed since ``shop`` was loaded. Other partitions are not rewritten.
    Returns each month's revenue before and after the refresh.
    """
    catalog = TableFolder(shop.spark, output_dir)
    before = catalog.read(_MONTHLY_REVENUE_TABLE).withColumnRenamed(
        "revenue", "revenue_before"
    )
    with scratch.scope(shop.spark):
        latest_events = scratch.materialize(feed.latest_events(events))
        # Include previously refreshed months, since an order may have moved out of one again.
        months = sorted(
            _get_affected_months(shop, latest_events)
            | set(catalog.notes["refreshed_months"])
        )
        orders = _prune_partitions(shop.orders, months).filter(
            year_month("order_date").isin(months)
        )
        unchanged = _order_values(
            orders.join(latest_events, "order_id", "left_anti"),
            _prune_partitions(shop.order_items, months),
        )
        changed = latest_events.select(
            "order_date", _value_if_completed(feed.event_value())
        )
        monthly = _monthly_revenue(unchanged.unionByName(changed))
        write = TableWrite(
            _MONTHLY_REVENUE_TABLE,
            monthly,
            partition_by="year_month",
            partitions=months,
        )
        catalog.publish(write, refreshed_months=months)
    return before.join(
        catalog.read(_MONTHLY_REVENUE_TABLE), "year_month", "full"
    ).select(
        "year_month",
        zero_if_null("revenue_before").alias("revenue_before"),
        zero_if_null("revenue").alias("revenue_after"),
        col("year_month").isin(months).alias("refreshed"),
    )


def _get_affected_months(shop: Shop, latest_events: DataFrame) -> set[str]:
    existing_orders = shop.orders.join(latest_events, "order_id", "left_semi")
    dates = sales.filter_dated(
        existing_orders.select("order_date").union(latest_events.select("order_date"))
    )
    return {
        month
        for (month,) in dates.select(year_month("order_date")).distinct().collect()
    }


def _prune_partitions(df: DataFrame, months: Collection[str]) -> DataFrame:
    """Filter to the given month partitions if the table is clustered."""
    return (
        df.filter(col(ORDER_MONTH).isin(*months)) if ORDER_MONTH in df.columns else df
    )


def _value_if_completed(value: Column) -> Column:
    return when(sales.is_completed(), value).alias("value")


def _order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    totals = items.groupBy("order_id").agg(F.sum(line_revenue()).alias("value"))
    orders_with_totals = orders.join(totals, "order_id", "left")
    return orders_with_totals.select("order_date", _value_if_completed(col("value")))


def _monthly_revenue(order_values: DataFrame) -> DataFrame:
    by_month = sales.filter_dated(order_values).groupBy(
        year_month("order_date").alias("year_month")
    )
    return by_month.agg(round_to_cents(total("value")).alias("revenue"))
