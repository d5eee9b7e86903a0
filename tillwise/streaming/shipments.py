"""Streaming shipment metrics: daily KPIs per region and weekly trending products.

Both jobs deduplicate events and exclude late ones from the metrics. There is no watermark, so files
may arrive in any order: duplicates are detected against the ids stored for the same event day. Each
micro-batch is merged into a table of partial aggregates partitioned by day, and only the affected
days or windows are recomputed.
"""

from collections.abc import Collection, Iterable, Iterator
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_sub,
    explode,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.dates import utc_day
from tillwise.functions.money import round_to_cents
from tillwise.model import SHIPPED, Shop
from tillwise.operators.ranking import top_k_per_group
from tillwise.reports import feed
from tillwise.scratch import ScratchTable
from tillwise.sources.tables import TableFolder, TableWrite
from tillwise.streaming.pages import PAGE, PagedTable
from tillwise.streaming.runner import Pace, start_publishing, read_feed_stream

TREND_DAYS = 7
TRENDING_PRODUCTS = 10

_REGION_DAYS_SCHEMA = "event_day date, region string, shipments bigint, customers bigint, shipped_value decimal(35,2)"
_RANKING_SCHEMA = "window_start date, position bigint, product_id string, units bigint"
_SEEN_EVENTS = PagedTable("seen_events")


def _is_shipment() -> Column:
    return (col("status") == SHIPPED) & ~feed.is_late()


def _deduplicate_events(
    tables: TableFolder, events: DataFrame
) -> tuple[DataFrame, list[date], TableWrite]:
    """Return the batch's unseen events, their shipment dates, and a write recording their ids."""
    event_day = utc_day("event_time")
    dated_events = events.withColumns(
        {"event_day": event_day, PAGE: event_day.cast("string")}
    )
    batch = ScratchTable(dated_events, tables.spark, pages=collect_set(PAGE))
    seen_ids = tables.read_or_empty(
        _SEEN_EVENTS.name, "event_id bigint", batch.metrics["pages"]
    )
    new_events = ScratchTable(
        batch.rows.dropDuplicates(["event_id"]).join(seen_ids, "event_id", "left_anti"),
        days=collect_set(when(_is_shipment(), col(PAGE))),
    )
    days = [date.fromisoformat(day) for day in new_events.metrics["days"]]
    return (
        new_events.rows.drop(PAGE),
        days,
        _SEEN_EVENTS.add(tables, new_events.rows.select("event_id", PAGE)),
    )


def _sum_by_day(df: DataFrame, key: str) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in df.columns if name not in ("event_day", key)
    )
    return df.groupBy("event_day", key).agg(*sums)


def _overwrite_day_partitions(
    table: str, df: DataFrame, days: Collection[date]
) -> TableWrite:
    rebalanced = df.hint("rebalance", "event_day")
    return TableWrite(table, rebalanced, partition_by="event_day", partitions=days)


def start_region_daily_kpis(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
    *,
    shop: Shop
) -> StreamingQuery:
    """Stream shipments, buyers and shipped value per day and region; route late rows to ``late_events``."""
    events = read_feed_stream(spark, feed_dir, pace).filter(
        _is_shipment() | feed.is_late()
    )
    return start_publishing(
        spark, events, output_dir, pace, partial(_update_regions, shop)
    )


def _update_regions(
    shop: Shop, tables: TableFolder, events: DataFrame
) -> Iterator[TableWrite]:
    events, days, seen_ids_write = _deduplicate_events(tables, events)
    new_shipments = events.filter(_is_shipment()).select(
        "event_day",
        "customer_id",
        lit(1).cast("long").alias("shipments"),
        feed.event_value(round_lines=True).alias("shipped_value"),
    )
    existing = tables.read_or_empty("buyer_days", new_shipments.schema, days)
    buyer_days = _sum_by_day(existing.unionByName(new_shipments), "customer_id")
    recomputed = (
        buyer_days.join(shop.customers, "customer_id", "left")
        .groupBy("event_day", "region")
        .agg(
            F.sum("shipments").alias("shipments"),
            count("customer_id").alias("customers"),
            round_to_cents(F.sum("shipped_value")).alias("shipped_value"),
        )
    )
    unchanged = tables.read_or_empty("region_days", _REGION_DAYS_SCHEMA).filter(
        ~col("event_day").isin(days)
    )
    yield seen_ids_write
    yield _overwrite_day_partitions("buyer_days", buyer_days, days)
    yield TableWrite("region_days", unchanged.unionByName(recomputed).hint("rebalance"))
    yield TableWrite("late_events", events.filter(feed.is_late()), append=True)


def read_region_daily_kpis(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per UTC day and region; the null region also includes unknown customers."""
    return TableFolder(spark, output_dir).read_or_empty(
        "region_days", _REGION_DAYS_SCHEMA
    )


def start_trending_products(
    spark: SparkSession, feed_dir: str, output_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Stream the top products by units shipped per sliding window of ``TREND_DAYS`` UTC days."""
    shipments = read_feed_stream(spark, feed_dir, pace).filter(_is_shipment())
    return start_publishing(spark, shipments, output_dir, pace, _update_ranking)


def _shift_dates(days: Collection[date], offsets: Iterable[int]) -> set[date]:
    return {day + timedelta(offset) for offset in offsets for day in days}


def _update_ranking(tables: TableFolder, shipments: DataFrame) -> Iterator[TableWrite]:
    shipments, days, seen_ids_write = _deduplicate_events(tables, shipments)
    new_units = (
        feed.events_to_order_items(shipments, "event_day")
        .filter(col("product_id").isNotNull() & (col("quantity") > 0))
        .select("event_day", "product_id", col("quantity").cast("long").alias("units"))
    )

    def union_with_stored_units(partitions: Collection[date]) -> DataFrame:
        return tables.read_or_empty(
            "product_days", new_units.schema, partitions
        ).unionByName(new_units)

    affected_windows = _shift_dates(days, range(1 - TREND_DAYS, 1))
    is_affected = col("window_start").isin(affected_windows)
    window_starts = sequence(date_sub("event_day", TREND_DAYS - 1), "event_day")
    totals = (
        union_with_stored_units(_shift_dates(affected_windows, range(TREND_DAYS)))
        .withColumn("window_start", explode(window_starts))
        .filter(is_affected)
        .groupBy("window_start", "product_id")
        .agg(F.sum("units").alias("units"))
    )
    recomputed = top_k_per_group(
        totals, ["window_start"], "units", "product_id", TRENDING_PRODUCTS
    )
    unchanged = tables.read_or_empty("ranking", _RANKING_SCHEMA).filter(~is_affected)
    yield seen_ids_write
    yield _overwrite_day_partitions(
        "product_days", _sum_by_day(union_with_stored_units(days), "product_id"), days
    )
    yield TableWrite("ranking", unchanged.unionByName(recomputed).hint("rebalance"))


def read_trending_products(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the top products for each window that contains a shipment."""
    return TableFolder(spark, output_dir).read_or_empty("ranking", _RANKING_SCHEMA)
