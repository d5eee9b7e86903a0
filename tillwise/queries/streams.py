"""Queries that run a streaming job over the store's archived input and return its final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.money import cast_decimals_to_double
from tillwise.queries import settings
from tillwise.sources.store import read_export_lines, read_order_feed, read_shop
from tillwise.streaming import archive, csv_ingest, fulfilment, ledger, shipments
from tillwise.streaming.replay import StartJob, replay_export, replay_feed


def _replay(
    spark: SparkSession, store_dir: str, output_dir: str | None, start: StartJob
) -> str:
    output_dir = settings.resolve_output_folder(spark, output_dir)
    replay_feed(read_order_feed(spark, store_dir), start, output_dir)
    return output_dir


def stream_csv_ingest(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest export files as they arrive and count each file's records by outcome."""
    output_dir = settings.resolve_output_folder(spark, output_dir)
    replay_export(
        read_export_lines(spark, store_dir), csv_ingest.start_csv_ingest, output_dir
    )
    return csv_ingest.read_ingest_counts(spark, output_dir)


def stream_feed_archive(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and archive the feed, then summarize arrival delays by day."""
    output_dir = _replay(spark, store_dir, output_dir, archive.start_feed_archive)
    return archive.summarize_feed_delays(archive.read_feed_archive(spark, output_dir))


def stream_order_state(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each order's current status and fulfilment times."""
    output_dir = _replay(spark, store_dir, output_dir, fulfilment.start_order_state)
    return fulfilment.read_order_state(spark, output_dir)


def stream_unshipped_alerts(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return alerts for orders still pending 72 hours after they were placed."""
    output_dir = _replay(
        spark, store_dir, output_dir, fulfilment.start_unshipped_alerts
    )
    return fulfilment.read_unshipped_alerts(spark, output_dir)


def stream_monthly_revenue(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly revenue as orders are completed, amended and returned."""
    start = partial(ledger.start_monthly_revenue, shop=read_shop(spark, store_dir))
    output_dir = _replay(spark, store_dir, output_dir, start)
    return cast_decimals_to_double(ledger.read_monthly_revenue(spark, output_dir))


def stream_customer_rfm_measures(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each buyer's last order date, order count and spend for RFM scoring."""
    start = partial(ledger.start_buyer_measures, shop=read_shop(spark, store_dir))
    output_dir = _replay(spark, store_dir, output_dir, start)
    return cast_decimals_to_double(ledger.read_buyer_measures(spark, output_dir))


def stream_region_daily_kpis(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate shipments, buyers and shipped value by day and customer region."""
    start = partial(shipments.start_region_daily_kpis, shop=read_shop(spark, store_dir))
    output_dir = _replay(spark, store_dir, output_dir, start)
    return cast_decimals_to_double(shipments.read_region_daily_kpis(spark, output_dir))


def stream_trending_products(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten most shipped products in each seven-day sliding window."""
    output_dir = _replay(
        spark, store_dir, output_dir, shipments.start_trending_products
    )
    return shipments.read_trending_products(spark, output_dir)
